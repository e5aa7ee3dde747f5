"""Library-wide rules checked on the source: no Python row functions, and
lineage is cut only with reliable checkpoints."""

import pathlib
import re

SOURCE = pathlib.Path(__file__).resolve().parent.parent / "skein"


def _code():
    return {p: p.read_text() for p in SOURCE.rglob("*.py")}


def test_no_python_udfs():
    # The optional corpus operators train and apply models in Arrow batches.
    pattern = re.compile(r"\b(udf|pandas_udf|udtf|mapInPandas|applyInPandas|mapInArrow)\s*\(")
    assert not [p for p, src in _code().items() if p.parent.name != "llm" and pattern.search(src)]


def test_no_local_checkpoints():
    assert not [p.name for p, src in _code().items() if "localCheckpoint" in src]
