"""Marked stretches of a text: ``array<struct<kind, start, end>>`` in code points, end exclusive."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]

_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def span_column(find: Callable[[str], list[Span]], text: "Column | str") -> Column:
    """The spans that ``find`` returns for each text; a null text has none."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(([dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py() or "")] for t in texts), _TYPE)

    return spans(text)


def listed(spans: "Column | str") -> Column:
    """Spans as one string: ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def of_kind(spans: "Column | str", kinds: tuple[str, ...]) -> Column:
    """The spans of some kinds only."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def without_overlaps(more: list[Span], spans: list[Span]) -> list[Span]:
    """Those of ``more`` that overlap nothing in ``spans``; both ascend and neither overlaps itself by much."""
    taken, kept, n = sorted(spans, key=lambda s: s[1]), [], 0
    for span in sorted(more, key=lambda s: s[1]):
        while n < len(taken) and taken[n][2] <= span[1]:
            n += 1
        if all(t[1] >= span[2] or t[2] <= span[1] for t in taken[n:n + 4]):
            kept.append(span)
    return kept
