"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import materialize, new_job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps then see one fixed copy, also when an executor is lost.
    """
    return materialize(df, new_job_dir(df.sparkSession, name))


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sampled_by_class(df: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class (all, if fewer), picked by a hash of the id.

    The sizes are counted first, so only ids and classes are read for that,
    and the pick is the same in every run. Rows without a class are left out.
    """
    known = df.where(F.col(class_col).isNotNull())
    share = {row[0]: min(1.0, per_class / row[1]) for row in known.groupBy(class_col).count().collect()}
    if not share:
        return known
    spread = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) / float(1 << 20)
    limit = F.coalesce(*[F.when(F.col(class_col) == F.lit(c), F.lit(s)) for c, s in share.items()])
    return known.where(spread < limit)


#: Applications whose workers have this library.
_shipped: set[str] = set()


def in_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInPandas``, with this library sent to the Python workers first.

    Spark's own file server hands it out, so it needn't be installed there.
    """
    send_library(df)
    return df.mapInPandas(function, schema)


def send_library(df: DataFrame) -> None:
    """Make this library importable in the Python workers of the session of ``df``."""
    context = df.sparkSession.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent.parent
    archive = Path(tempfile.mkdtemp(prefix="skein-")) / f"{package.name}-library.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
