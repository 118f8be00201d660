"""Personal data by fixed formats, and by contexts learned from them.

Addresses, cards and phone numbers in the usual formats are found directly. They are
also seeds: the words around them become patterns. A pattern is trusted by how many of
the values it surrounds are trusted, and a value by the patterns around it; both are
scored in turn over all documents. Patterns that end up with high confidence then
point out identifiers in formats that no rule knows, whatever characters they have.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.storage import materialize

KINDS = ("email", "ip", "card", "phone")
ROUNDS, CONFIDENCE, SUPPORT = 3, 0.8, 3
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_UNIT = re.compile(r"\S*[0-9]\S*(?:\s+\S*[0-9]\S*)*|\S+")  # neighbouring words with digits are one value
_WORD = re.compile(r"\S+\s*")
_PIECE = re.compile(r"\S[\s\S]{0,9999}\S*")  # whole words, a bounded number at a time however long a text is
_DIGIT = re.compile("[0-9]")
_EDGE = string.punctuation
CELLS = 1 << 20
_NEAR = 80  # characters in which the words beside a value are looked for


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all values in a known format, in order; per kind the leftmost, without overlaps."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):  # the part before "@" is looked for backwards, which stays linear in the text
        start = last + len(text[last : m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    if any(d in text for d in string.digits):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for kind, pattern, few, many in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if few <= len(digits) <= many and (kind == 3 or _luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Patterns around a value: the two words before it, and one on either side."""
    before = text[max(0, start - _NEAR) : start].lower().rsplit(None, 2)[-2:]
    after = text[end : end + _NEAR].lower().split(None, 1)[:1]
    left = [" ".join([*before, "_"])] if len(before) == 2 else []
    return [*left, " ".join([before[-1], "_", after[0]])] if before and after else left


class Contexts:
    """What tasks know of the contexts of known values, in tables of a fixed size however many contexts there are.

    A context's cell holds its number of known values, or a larger one if another context
    shares the cell. So no context is missed; those let in by mistake have too few known values to be trusted.
    """

    def __init__(self, cells: dict[int, int], anchors: list[int]):
        self.seeds, self.anchors = np.zeros(CELLS, np.int64), np.zeros(CELLS, bool)
        self.seeds[list(cells)] = list(cells.values())
        self.anchors[anchors] = True

    def known_values(self, pattern: str) -> int:
        return int(self.seeds[zlib.crc32(pattern.encode()) % CELLS])

    def may_precede(self, words: list[str]) -> np.ndarray:
        """For each word, whether a value behind it may stand in one of the contexts."""
        return self.anchors[np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32, len(words)) % CELLS]


def _units(text: str, known: list[tuple[int, int, int]], contexts: Contexts) -> Iterator[tuple[int, int]]:
    """Places of the values between the ``known`` ones that may stand in one of ``contexts``.

    All words are looked up at once. Only those behind a word of a context, or with
    punctuation in front, are then looked at one by one.
    """
    at = 0
    for start, _, end in [*known, (len(text), -1, len(text))]:
        last, follows = "", True  # the word before and whether a value may follow it; behind a known value any may
        for piece in _PIECE.finditer(text, at, max(at, start)):
            words, places = piece[0].lower().split(), None
            follow = np.append(follows, contexts.may_precede(words))
            led = np.fromiter((w[0] in _EDGE for w in words), bool, len(words))
            for k in np.flatnonzero(follow[:-1] | led).tolist():
                word = words[k]
                lead = word[: len(word) - len(word.lstrip(_EDGE))]
                if lead == word or not (contexts.may_precede([lead])[0] if lead and (k or last) else follow[k]):
                    continue
                if _DIGIT.search(word) and _DIGIT.search(words[k - 1] if k else last):
                    continue  # a later word of a value
                if k and not places:
                    places = [*accumulate(map(len, _WORD.findall(text, *piece.span())), initial=piece.start())]
                place = (places[k] if k else piece.start()) + len(lead)
                yield place, place + len(_UNIT.match(text, place, max(at, start))[0].rstrip(_EDGE))
            last, follows = words[-1], follow[-1]
        at = max(at, end)


def _scan(docs: DataFrame, contexts: Contexts | None = None) -> DataFrame:
    """Known values of every row, and all values ``found`` in ``contexts``; without these, the known values in any context.

    A task stops listing other values for a context once they outnumber the known ones,
    which already rules the context out.
    """
    listed = docs.sparkSession.sparkContext.broadcast(contexts)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others, contexts = defaultdict(set), listed.value

        def open_slots(value: str, patterns: list[str]) -> list[str]:
            out = [p for p in patterns if (n := contexts.known_values(p)) and len(others[p]) <= n]
            for p in out:
                others[p].add(value)
            return out

        for part in parts:
            known, values = [], []
            for text in part.column(1).to_pylist():
                text = text or ""
                spans = find_formats(text)
                known.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
                found = [(s, e, k, [p for p in _contexts(text, s, e) if contexts is None or contexts.known_values(p)]) for s, k, e in spans]
                if contexts:
                    found += [(s, e, -1, open_slots(text[s:e], _contexts(text, s, e))) for s, e in _units(text, spans, contexts)]
                values.append([{"kind": k, "value": text[s:e], "start": s, "end": e, "patterns": p} for s, e, k, p in found if p])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(known, span), pa.array(values, value)], ["doc_id", "known", "found"])

    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    value = pa.list_(pa.struct([("kind", pa.int32()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("patterns", pa.list_(pa.string()))]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, known array<struct<start:int,kind:int,end:int>>, "
        "found array<struct<kind:int,value:string,start:int,end:int,patterns:array<string>>>")


def _contexts_of_known_values(docs: DataFrame) -> Contexts:
    """The contexts of at least ``SUPPORT`` different known values."""
    seeds = _scan(docs).select(F.explode("found").alias("v")).select(F.explode("v.patterns").alias("pattern"), "v.value").distinct()
    counts = materialize(seeds.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT))
    words = F.split("pattern", " ")
    anchor = F.when(F.element_at(words, -1) == "_", F.element_at(words, -2)).otherwise(F.element_at(words, 1))
    cell = lambda c: (F.crc32(F.encode(c, "UTF-8")) % CELLS).alias("cell")
    # One row a cell at most reaches the driver.
    cells = counts.groupBy(cell(F.col("pattern"))).agg(F.max("n").alias("n")).collect()
    return Contexts({r.cell: r.n for r in cells}, [r.cell for r in counts.select(cell(anchor)).distinct().collect()])


def trusted_patterns(values: DataFrame) -> DataFrame:
    """``pattern`` and ``kind`` of the contexts in which nearly all values are trusted.

    ``values`` has ``pattern``, ``value`` and ``kind`` (-1: unknown). Each distinct
    value counts once for a pattern, so copies of a document add no support. At least half
    of a pattern's values must be known ones, and an unknown value counts only once some
    pattern around it has high confidence; else the values of a doubtful pattern would raise it.
    """
    edges = materialize(values.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    trust = edges.groupBy("value").agg(F.max((F.col("kind") >= 0).cast("double")).alias("trust"))
    for _ in range(ROUNDS):
        patterns = edges.join(trust, "value").groupBy("pattern").agg(
            F.avg("trust").alias("confidence"), F.count("*").alias("values"), F.count_if(F.col("kind") >= 0).alias("seeds"),
            F.mode(F.when(F.col("kind") >= 0, F.col("kind")), True).alias("seed_kind"))
        patterns = materialize(patterns.where((F.col("seeds") >= SUPPORT) & (2 * F.col("seeds") >= F.col("values"))))
        sure = F.max(F.when(F.col("confidence") >= CONFIDENCE, F.col("confidence")))
        trust = materialize(edges.join(patterns, "pattern", "left").groupBy("value").agg(
            F.greatest(F.max((F.col("kind") >= 0).cast("double")), F.coalesce(sure, F.lit(0.0))).alias("trust")))
    return patterns.where(F.col("confidence") >= CONFIDENCE).select("pattern", F.col("seed_kind").alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``learned`` spans (``start``, ``kind`` as a place in ``KINDS``, ``end``) of every row.

    Positions count code points. Null and empty texts have no spans, and rows that repeat an id are searched each.
    """
    scanned = materialize(_scan(docs, _contexts_of_known_values(docs)).withColumn("row", F.monotonically_increasing_id()))
    values = scanned.select("row", F.explode("found").alias("v")).select("row", "v.*").withColumn("pattern", F.explode("patterns")).drop("patterns")
    patterns = trusted_patterns(values.select("pattern", "value", "kind"))
    learned = values.where("kind < 0").drop("kind").join(patterns, "pattern").groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
    learned = learned.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("learned"))
    return scanned.join(learned, "row", "left").select(
        "doc_id", "known", F.coalesce("learned", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("learned"))
