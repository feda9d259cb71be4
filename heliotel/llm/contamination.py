"""Benchmark decontamination: one Aho-Corasick automaton over all test questions and answers.

Test items and documents are normalised alike: A-Z lower-cased, words of digits, letters and non-ASCII
characters. Every run of ten consecutive words of an item is a pattern (a shorter item is one pattern),
and each document is scanned once. Words inside a found run are hit, and their offsets in the original
text are reported.

Null and empty documents have no words; null or wordless items find nothing; an item without an id is
reported as an empty id; repeated rows get equal results.
"""

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.llm import words as W
from heliotel.session import shared_dir

WINDOW_WORDS = 10
#: Test text that one automaton holds (about 40 bytes of memory for each); more is scanned in further passes.
AUTOMATON_BYTES = 4 << 20
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOUND = "n_words int, words array<int>, spans array<struct<start: int, end: int>>, items array<string>"


class Screen:
    """The automaton of some test items; each Python worker builds it once."""

    def __init__(self, items: list[tuple[str, str]]):
        self.windows: dict[str, tuple[int, set]] = {}
        for item, text in items:
            words = (text or "").encode().translate(_NORMAL).split()
            size = min(WINDOW_WORDS, len(words))
            for k in range(len(words) - size + 1 if words else 0):
                key = f" {b' '.join(words[k:k + size]).decode('latin-1')} "
                self.windows.setdefault(key, (size, set()))[1].add(item or "")
        self.automaton = None

    def __getstate__(self) -> dict:
        return {"windows": self.windows, "automaton": None}

    def scan(self, text: bytes) -> dict:
        """Words of ``text``, indexes of those that are hit, their spans (code points, joined where neighbours are hit) and the items found."""
        if self.automaton is None and self.windows:
            self.automaton = ahocorasick.Automaton()
            for key, value in self.windows.items():
                self.automaton.add_word(key, value)
            self.automaton.make_automaton()
        words = text.translate(_NORMAL).split()
        normal = f" {b' '.join(words).decode('latin-1')} "
        found = list(self.automaton.iter(normal)) if words and self.windows else []
        if not found:
            return {"n_words": len(words), "words": [], "spans": [], "items": []}
        gaps = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
        hit = np.zeros(len(words), bool)
        for end, (size, _) in found:
            last = int(np.searchsorted(gaps, end))
            hit[last - size:last] = True
        at, spans = [m.span() for m in _WORD.finditer(text.decode())], []
        for k in np.flatnonzero(hit).tolist():
            if k and hit[k - 1]:
                spans[-1]["end"] = at[k][1]
            else:
                spans.append({"start": at[k][0], "end": at[k][1]})
        return {"n_words": len(words), "words": np.flatnonzero(hit).tolist(), "spans": spans,
                "items": sorted({item for _, (_, items) in found for item in items})}


def _scanner(screen: Broadcast):
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.struct([("n_words", pa.int32()), ("words", pa.list_(pa.int32())), ("spans", spans), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(_FOUND)
    def scan(text: pa.Array) -> pa.Array:
        data, at = W.text_bytes(text)
        return pa.array([screen.value.scan(data[a:b].tobytes()) for a, b in zip(at, at[1:])], schema)

    return scan


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with a column ``leaks``: n_words, hit words, their spans and the items found in each text."""
    items = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // AUTOMATON_BYTES) or 1
    docs = docs.drop("leaks")
    for k in range(passes):
        held = items.where(F.expr(f"pmod(xxhash64(item_id, text), {passes}) = {k}")).collect()
        now = _scanner(docs.sparkSession.sparkContext.broadcast(Screen([tuple(r) for r in held])))(F.col("text").cast("string"))
        if k == 0:
            docs = docs.withColumn("leaks", now)
        else:
            shared_dir(docs.sparkSession)
            docs = docs.checkpoint().withColumn("more_leaks", now).withColumn("leaks", F.expr(
                "named_struct('n_words', leaks.n_words, 'words', array_union(leaks.words, more_leaks.words), "
                "'spans', array_sort(array_union(leaks.spans, more_leaks.spans)), 'items', array_union(leaks.items, more_leaks.items))")).drop("more_leaks")
    return docs


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words, hit words and test items found in each document."""
    return find_leaks(docs.select("doc_id", "text"), items).selectExpr(
        "doc_id", "cast(leaks.n_words as long) n_words", "cast(size(leaks.words) as long) n_hit", "cast(size(leaks.items) as long) n_items",
        "sha2(array_join(array_sort(leaks.items), ','), 256) items_sha256", "size(leaks.words) > 0 contaminated", "leaks.spans spans")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any run of words from a test item; columns stay as they are, whatever their names."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return find_leaks(rows, items).where("size(leaks.words) = 0").select("row.*")
