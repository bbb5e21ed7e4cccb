"""Iterative proportional fitting of flows between origins and destinations."""

from pyspark.sql import DataFrame

from gridshare.operators.groups import join_groups, summarize
from gridshare.session import freeing_shuffles
from gridshare.sources.tables import Scratch, materialize

PASSES_PER_CHECKPOINT = 2

# Approximate number of flows per packed row. High-degree endpoints are split across several rows.
FLOWS_PER_ROW = 4096

_OPPOSITE_END = {"from": "to", "to": "from"}


def balance_flows(pairs: DataFrame, passes: int) -> DataFrame:
    """Compute the balanced ``flow`` for each (``from_id``, ``to_id``) pair, starting from ``seed``.

    A pass scales each destination's inflows to its ``to_total``, then each origin's outflows to its ``from_total``;
    flows that sum to 0 stay 0. Only the first pass rewrites the pairs, which brings even tiny seeds to a numerically
    safe magnitude. Later passes update one scale factor per origin and destination. They use flows packed into arrays
    by endpoint with integer surrogate keys, so a pass joins one row per endpoint instead of one per pair.
    """
    if passes < 1:
        raise ValueError("Balancing takes at least one pass")
    with freeing_shuffles(pairs.sparkSession), Scratch() as scratch:
        flows = scratch.store(pairs.withColumnRenamed("seed", "flow"))
        for end in ("to", "from"):
            agg_exprs = {
                "flow_sum": "sum(flow)",
                f"{end}_rows": f"ceil(count(*) / {FLOWS_PER_ROW})",
            }
            endpoints = summarize(flows, [f"{end}_id"], agg_exprs)
            endpoints = scratch.store(
                endpoints.selectExpr(
                    "*", f"monotonically_increasing_id() AS {end}_number"
                )
            )
            scaled = f"coalesce(try_divide(flow, flow_sum), 0D) * {end}_total AS flow"
            flows = join_groups(flows, endpoints, [f"{end}_id"]).selectExpr(
                "* EXCEPT (flow, flow_sum)", scaled
            )
            flows = scratch.store(flows) if end == "to" else materialize(flows)
        if passes == 1:
            return flows.select("from_id", "to_id", "flow")

        packed = {end: scratch.store(_pack_flows(flows, end)) for end in _OPPOSITE_END}
        to_sums = summarize(flows, ["to_number"], {"to_sum": "sum(flow)"})
        for pass_number in range(3, passes + 1):
            to_sums = _rescale(packed, _rescale(packed, to_sums, "to"), "from")
            if pass_number % PASSES_PER_CHECKPOINT == 0 and pass_number < passes:
                to_sums = scratch.store(to_sums)
        to_sums = materialize(to_sums)
        from_sums = materialize(_rescale(packed, to_sums, "to"))
    scaled = flows.join(to_sums, "to_number").join(from_sums, "from_number")
    return scaled.selectExpr(
        "from_id",
        "to_id",
        f"flow * {_scale_factor_sql('to')} * {_scale_factor_sql('from')} AS flow",
    )


def _pack_flows(flows: DataFrame, end: str) -> DataFrame:
    opposite_key = f"{_OPPOSITE_END[end]}_number"
    agg_exprs = {
        f"{end}_total": f"max({end}_total)",
        "flows": f"collect_list(struct({opposite_key}, flow))",
    }
    packed = summarize(
        flows,
        [f"{end}_number", f"pmod(xxhash64({opposite_key}), {end}_rows) AS lane"],
        agg_exprs,
    )
    return packed.selectExpr(
        f"{end}_number",
        f"{end}_total",
        f"flows.{opposite_key} AS others",
        "flows.flow AS flows",
    )


def _rescale(packed: dict[str, DataFrame], sums: DataFrame, known: str) -> DataFrame:
    """Scale the flows to match the totals at the ``known`` end, and return their sums at the opposite end."""
    opposite_end = _OPPOSITE_END[known]
    scaled = (
        packed[known]
        .join(sums, f"{known}_number")
        .selectExpr("*", f"{_scale_factor_sql(known)} AS factor")
    )
    flows = scaled.selectExpr(
        "factor", "flows", f"posexplode(others) AS (place, {opposite_end}_number)"
    )
    return summarize(
        flows,
        [f"{opposite_end}_number"],
        {f"{opposite_end}_sum": "sum(flows[place] * factor)"},
    )


def _scale_factor_sql(end: str) -> str:
    return f"coalesce(try_divide({end}_total, {end}_sum), 0D)"
