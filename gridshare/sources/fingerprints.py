"""Table fingerprints for change detection. Hashes are computed and summed on executors to scale to any table size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from gridshare.operators.groups import summarize
from gridshare.sources.tables import union_with_label


def delivery_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Fingerprint each table's rows and file metadata. Both ``tables`` and the result are keyed by source path.

    Changed rows change the fingerprint even if file names, sizes and modification times match. So do identical rows in
    different files, since a new delivery always counts as a change. Each table is scanned once, without a shuffle.
    """
    hashes = {
        path: row_hashes(df).union(_file_hashes(df, path))
        for path, df in tables.items()
    }
    fingerprint_expr = "concat_ws(':', count(*), sum(cast(hash AS decimal(28, 0))))"
    fingerprints = summarize(
        union_with_label(hashes, "path"), ["path"], {"fingerprint": fingerprint_expr}
    )
    return dict.fromkeys(tables, "0") | dict(fingerprints.collect())


def row_hashes(df: DataFrame) -> DataFrame:
    """Compute a 64-bit ``hash`` per row. Spark's hash ignores nulls and array boundaries, so both are encoded too."""
    hash_cols = (
        col
        for field in df.schema
        for col in (df[field.name], _layout(df[field.name], field.dataType))
    )
    return df.select(F.xxhash64(*hash_cols).alias("hash"))


def _layout(col: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, ArrayType):
        return col.isNull()
    if not isinstance(data_type.elementType, ArrayType):
        return F.coalesce(F.array_size(col), F.lit(-1))
    element_layouts = F.transform(
        col, lambda element: _layout(element, data_type.elementType)
    )
    return F.struct(
        F.coalesce(F.array_size(col), F.lit(-1)).alias("size"),
        element_layouts.alias("inner"),
    )


def _file_hashes(df: DataFrame, path: str) -> DataFrame:
    files = df.sparkSession.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "xxhash64(substring_index(path, '/', -1), length, modificationTime) AS hash"
    )
