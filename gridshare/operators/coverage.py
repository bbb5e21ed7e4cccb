"""Greedy maximum coverage: selecting a limited number of sites to cover as much demand as possible."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.operators.groups import summarize
from gridshare.sources.tables import Scratch

# Gains within this tolerance are tied. Selection stops once the best gain no longer exceeds MIN_GAIN.
GAIN_TIE_TOLERANCE = 1e-6
MIN_GAIN = 0.001


def greedy_cover(coverage: DataFrame, max_sites: int) -> DataFrame:
    """Greedily select up to ``max_sites`` sites per ``scenario`` by marginal gain, breaking ties by lowest ``site``.

    ``coverage`` has one row per ``scenario``, ``site`` and ``client``, with that client's ``demand``. Returns each
    selection's ``position``, ``site``, ``gain`` and cumulative gain as ``total``. Each iteration handles all scenarios.
    Only selected sites are collected to the driver, and while few clients are covered, only partial sums are shuffled.
    """
    selected = []
    with Scratch() as input_scratch, Scratch() as iter_scratch:
        coverage = uncovered = input_scratch.store(coverage.filter("demand > 0"))
        for position in range(1, max_sites + 1):
            if selected:
                filters = (
                    (F.col("scenario") == scenario) & (F.col("site") == site)
                    for scenario, _, site, _ in selected
                )
                covered = iter_scratch.replace(
                    coverage.filter(reduce(or_, filters)).select("scenario", "client")
                )
                uncovered = coverage.join(covered, ["scenario", "client"], "left_anti")
            best_sites = _select_best_sites(uncovered).collect()
            if not best_sites:
                break
            selected += [
                (row.scenario, position, row.site, row.gain) for row in best_sites
            ]
    result = coverage.sparkSession.createDataFrame(
        selected, "scenario string, position int, site string, gain double"
    )
    return result.selectExpr(
        "*", "sum(gain) OVER (PARTITION BY scenario ORDER BY position) AS total"
    )


def _select_best_sites(uncovered: DataFrame) -> DataFrame:
    """Return the site with the highest marginal gain for each scenario whose best gain exceeds ``MIN_GAIN``."""
    gains = summarize(uncovered, ["scenario", "site"], {"gain": "sum(demand)"})
    max_gains = summarize(gains, ["scenario"], {"best": "max(gain)"}).filter(
        f"best > {MIN_GAIN}D"
    )
    # An inner join would push different filters into the two uses of gains, preventing shuffle reuse.
    tied = gains.join(F.broadcast(max_gains), "scenario", "left").filter(
        f"coalesce(best - gain <= {GAIN_TIE_TOLERANCE}D, false)"
    )
    return summarize(
        tied, ["scenario"], {"site": "min(site)", "gain": "min_by(gain, site)"}
    )
