"""Order-preserving integer encoding of string tags.

Spark computes ``max`` over numbers with a hash aggregate, but needs a sort aggregate for strings. Codes are decoded
arithmetically or from an array literal, so using them never adds a join, regardless of data size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DIGITS = 17

# Maximum number of labels to collect and inline in a query plan.
MAX_LABELS = 1024

# Sentinel code for a null tag, greater than every other code.
NULL_CODE = 2**63 - 1


class TagCodec(NamedTuple):
    """Dictionary-encodes tags by position in ``labels`` (sorted UTF-8 hex), or encodes digit strings if it is None.

    Digit strings are right-padded with zeros and suffixed with their length, preserving text order: "09" < "1" < "10".
    """

    labels: Sequence[str] | None = None

    def encode(self, tag: str) -> str:
        """Return a SQL expression that encodes a tag."""
        if self.labels is None:
            return f"coalesce(bigint(rpad({tag}, {MAX_DIGITS}, '0')) * 32 + length({tag}), {NULL_CODE})"
        return f"coalesce(array_position({self._listed}, {tag}), {NULL_CODE})"

    def decode(self, code: str) -> str:
        """Return a SQL expression that decodes a code to its tag, preserving nulls."""
        if self.labels is None:
            tag = f"left(lpad(string({code} div 32), {MAX_DIGITS}, '0'), int({code} % 32))"
        else:
            tag = f"element_at({self._listed}, int({code}))"
        return f"if({code} < {NULL_CODE}, {tag}, NULL)"

    @property
    def _listed(self) -> str:
        return "array({})".format(
            ", ".join(f"string(X'{label}')" for label in self.labels)
        )


def build_tag_codecs(tags: DataFrame, layer_ids: Sequence[int]) -> dict[int, TagCodec]:
    """Build a ``_tag`` codec for each given ``_layer``, skipping non-numeric layers with too many distinct tags.

    A single scan resolves layers whose tags are all numeric or all non-numeric; an empty tag is compatible with both.
    Any other layer is rescanned individually.
    """

    def collect_labels(
        label_expr: str, *selected_ids: int
    ) -> list[tuple[int, str | None]]:
        layer_tags = tags.filter(
            F.col("_layer").isin(*selected_ids) & F.isnotnull("_tag")
        )
        return (
            layer_tags.selectExpr("_layer", label_expr).distinct().take(MAX_LABELS + 1)
            if selected_ids
            else []
        )

    label_rows = collect_labels(
        rf"if(_tag RLIKE '^[0-9]{{1,{MAX_DIGITS}}}\\z', NULL, hex(_tag))", *layer_ids
    )
    if len(label_rows) > MAX_LABELS:
        per_layer_codecs = (
            [build_tag_codecs(tags, [layer_id]) for layer_id in layer_ids]
            if len(layer_ids) > 1
            else []
        )
        return {
            layer_id: codec
            for codecs in per_layer_codecs
            for layer_id, codec in codecs.items()
        }
    codecs = {}
    for layer_id in layer_ids:
        labels = [
            label for row_layer_id, label in label_rows if row_layer_id == layer_id
        ]
        if any(labels) and None in labels:
            labels = [label for _, label in collect_labels("hex(_tag)", layer_id)]
        if len(labels) <= MAX_LABELS:
            codecs[layer_id] = TagCodec(sorted(labels) if any(labels) else None)
    return codecs
