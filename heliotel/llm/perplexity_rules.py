"""Quality rules on whole texts, with word n-gram perplexity bands for each language.

Plain rules come first: too few words, or too many words in repeated five-word windows. The rest is
judged by a modified Kneser-Ney model of word pairs that Spark counts over all documents. The model grows
with the corpus: of a language with n words, it holds each word and pair found a fixed part of sqrt(n) times
or more, so it holds some multiple of sqrt(n) at most and every task can keep it. The mass of all others stays
in the model as one unseen word and in the back-off weights. Texts whose bits per word lie above or below
the language's band are rejected.

Null texts are empty and fail the plain rules; a null language counts as a language of its own; equal
rows get equal results; an empty table gives an empty result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.llm import words as W

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_END = np.isin(np.arange(256), [10])
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits double"
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 10, 20, 5

#: Of a language with n words, the model holds words found WORD_PART * sqrt(n) times or more, and pairs found
#: PAIR_PART * sqrt(n) times, but twice at least: up to sqrt(n) / WORD_PART words and sqrt(n) / PAIR_PART pairs.
WORD_PART, PAIR_PART = 1 / 8, 1 / 128
#: A language's band ends this many times as far from its middle as its quartiles do, and chance may carry
#: a text of n words CHANCE / sqrt(n) bits per word further.
SPREAD, CHANCE = 3.0, 12.0


#: A common word must follow this many different words for each of its first 100 occurrences, and this many at least, else it only comes from copies.
VARIETY, LEAST_VARIETY = 0.2, 4


class Model(NamedTuple):
    """Word pairs of every language in sorted hash arrays.

    Ids: the common words in order, then one unseen word for each language, then one text start for each.
    A pair is keyed by id before * number of ids + id.
    """

    langs: dict
    words: np.ndarray
    follow_bits: np.ndarray
    back_off_bits: np.ndarray
    pairs: np.ndarray
    pair_bits: np.ndarray

    def ids(self, lang: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return lookup(self.words, in_language(lang, keys), np.arange(len(self.words)), len(self.words) + lang)

    def pair_ids(self, lang: np.ndarray, found: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Id of each word, and of its pair with the word before it in its text."""
        of = lang[found.text()]
        ids = self.ids(of, found.key)
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        begin = found.first[:-1][np.diff(found.first) > 0]
        before[begin] = len(self.words) + len(self.langs) + of[begin]
        return ids, before * (len(self.words) + 2 * len(self.langs)) + ids


def in_language(lang: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return W.mix(keys + W.mix(lang.astype(np.uint64) + np.uint64(1)))


def lookup(table: np.ndarray, keys: np.ndarray, values: np.ndarray, other) -> np.ndarray:
    """Values beside ``keys`` in a sorted table, ``other`` where it lacks them."""
    if not len(table):
        return np.zeros(len(keys), values.dtype) + other
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], other)


def codes(lang: pa.Array, langs: dict) -> np.ndarray:
    return np.array([langs.get(x, -1) for x in lang.to_pylist()], np.int64)


def _rows(lang, tally: W.Tally):
    keys, n = tally.drain()
    for low in range(0, len(keys), 100_000):
        part = slice(low, low + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys[part]), pa.string()), pa.array(keys[part].view(np.int64)), pa.array(n[part])], ["lang", "key", "n"])


def _count_words(batches):
    tallies: dict = {}
    for batch in batches:
        for low, high in W.parts(batch.column(1)):
            names = np.array(batch.column(0)[low:high].to_pylist() + [None], object)[:-1]
            found = W.split_words(*W.text_bytes(batch.column(1)[low:high]))
            owner = found.text()
            for one in set(names):
                tally = tallies.setdefault(one, W.Tally())
                if tally.add(found.key[np.equal(names, one)[owner]]):
                    yield from _rows(one, tally)
    for one, tally in tallies.items():
        yield from _rows(one, tally)


def _counted(docs: DataFrame, count) -> DataFrame:
    rows = docs.mapInArrow(count, "lang string, key long, n long")
    return rows.groupBy("lang", "key").agg(F.sum("n").alias("n")).persist(StorageLevel.DISK_ONLY)


def fit(docs: DataFrame) -> Model:
    """Count words, then pairs of common words, over all of ``docs`` (columns lang and text)."""
    docs = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counts = _counted(docs, _count_words)
    total = counts.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    common = (counts.join(total, F.col("lang").eqNullSafe(F.col("of"))).where(F.expr(f"n >= greatest(2, {WORD_PART} * sqrt(total))"))
              .select("lang", "key").toPandas())
    kinds = [(r["of"], r["kinds"]) for r in total.collect()]
    counts.unpersist()
    langs = {one: i for i, (one, _) in enumerate(kinds)}
    lang = np.array([langs[None if x != x else x] for x in common["lang"]], np.int64)
    words = in_language(lang, common["key"].to_numpy(np.int64).view(np.uint64))
    order = np.argsort(words)
    none = np.empty(0)
    plain = docs.sparkSession.sparkContext.broadcast(Model(langs, words[order], none, none, none, none))

    def count_pairs(batches):
        tally = W.Tally()
        for batch in batches:
            for low, high in W.parts(batch.column(1)):
                found = W.split_words(*W.text_bytes(batch.column(1)[low:high]))
                if tally.add(plain.value.pair_ids(codes(batch.column(0)[low:high], langs), found)[1].astype(np.uint64)):
                    yield from _rows(None, tally)
        yield from _rows(None, tally)

    pairs = _counted(docs, count_pairs)
    return _smooth(pairs, langs, words[order], lang[order], np.array([n for _, n in kinds], np.int64))


def _smooth(pairs: DataFrame, langs: dict, words: np.ndarray, lang: np.ndarray, kinds: np.ndarray) -> Model:
    """Modified Kneser-Ney estimates: three discounts, and single words by how many different words they follow."""
    n_words, n_langs = len(words), len(langs)
    size = n_words + 2 * n_langs
    used = pairs.groupBy(F.expr(f"key % {size}").alias("word")).agg(F.sum("n").alias("n"), F.count("*").alias("after")).toPandas()
    varied = np.ones(n_words, bool)
    few = used[(used["word"] < n_words) & (used["after"] < np.maximum(VARIETY * np.minimum(used["n"], 100), LEAST_VARIETY))]
    varied[few["word"]] = False
    new = np.concatenate([np.where(varied, np.cumsum(varied) - 1, varied.sum() + lang), varied.sum() + np.arange(2 * n_langs)])
    words, lang, n_words = words[varied], np.concatenate([lang[varied], np.tile(np.arange(n_langs), 2)]), int(varied.sum())
    old, size = size, n_words + 2 * n_langs

    @F.arrow_udf("long")
    def renumber(key: pa.Array) -> pa.Array:
        key = key.to_numpy(zero_copy_only=False)
        return pa.array(new[key // old] * size + new[key % old])

    counted, pairs = pairs, (pairs.groupBy(renumber("key").alias("key")).agg(F.sum("n").alias("n"))
             .withColumns({"before": F.expr(f"key div {size}"), "word": F.expr(f"key % {size}")}).persist(StorageLevel.DISK_ONLY))
    n_of = pairs.agg(F.sum("n").alias("total"), *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    counted.unpersist()
    n1, n2, n3, n4 = (n_of[f"n{k}"] + 1 for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    off = [min(max(k - (k + 1) * y * more / less, 0.1), k - 0.1) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    after = pairs.groupBy("word").agg(F.count("*").alias("n"), F.sum("n").alias("total")).toPandas()
    least = np.maximum(2, PAIR_PART * np.sqrt(np.bincount(lang[after["word"]], after["total"], n_langs)))

    @F.arrow_udf("boolean")
    def often_enough(word: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(n.to_numpy() >= least[lang[word.to_numpy()]])

    pairs_left = pairs.withColumns({"left": F.expr(f"n - case n when 1 then {off[0]}D when 2 then {off[1]}D else {off[2]}D end"),
                                    "kept": often_enough("word", "n")})
    follow, back, seen = np.full(size, 0.5), np.ones(size), np.ones(size)
    follow[after["word"]] = after["n"]
    follow /= np.bincount(lang, follow, n_langs)[lang]
    before = pairs_left.groupBy("before").agg(F.sum("n").alias("n"), F.sum(F.expr("if(kept, left, 0D)")).alias("kept")).toPandas()
    seen[before["before"]] = before["n"]
    back[before["before"]] = np.maximum(1 - before["kept"] / before["n"], 1e-9)
    rows = pairs_left.where("kept").select("key", "left", "before", "word").toPandas().sort_values("key")
    pairs.unpersist()
    rare = np.zeros(size)  # an unseen word is one of so many
    rare[n_words:n_words + n_langs] = np.log2(np.maximum(kinds - np.bincount(lang[:n_words], minlength=n_langs), 1))
    word, first = rows["word"].to_numpy(np.int64), rows["before"].to_numpy(np.int64)
    share = rows["left"].to_numpy(float) / seen[first] + back[first] * follow[word]
    return Model(langs, words, rare - np.log2(follow), -np.log2(back), rows["key"].to_numpy(np.int64), rare[word] - np.log2(share))


def _repeated(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more in its text."""
    _, at, n = np.unique(W.mix(keys + W.mix(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    return n[at] > 1


def measure_texts(lang: pa.Array, text: pa.Array, model: Model) -> pa.Array:
    """Measures of each text, as MEASURES lists them; bits is null for a text without words."""
    data, at = W.text_bytes(text)
    found, n_texts = W.split_words(data, at), len(text)
    n_words = np.diff(found.first)
    chars = W.byte_sums(~W.BLANK[data] & ((data & 0xC0) != 0x80), at)
    symbols = W.byte_sums(SYMBOLS[data], at)

    start, end = W.spans(data, at, LINE_END)
    full = np.searchsorted(found.start, start) < np.searchsorted(found.start, end)  # lines that hold a word
    of = np.searchsorted(at, start[full], "right") - 1
    line = W.mix(W.span_keys(data, start[full], end[full]) + W.mix(of.astype(np.uint64)))
    again = np.bincount(of, minlength=n_texts) - np.bincount(of[np.unique(line, return_index=True)[1]], minlength=n_texts)

    keys, begin = W.window_keys(found.key, found.first, WINDOW)
    owner = found.text()
    begin = begin[_repeated(keys, owner[begin])] if len(begin) else begin
    edge = np.bincount(begin, minlength=len(owner) + 1) - np.bincount(begin + WINDOW, minlength=len(owner) + 1)
    covered = W.sums(np.cumsum(edge[:len(owner)]) > 0, found.first)

    ids, pair = model.pair_ids(codes(lang, model.langs), found)
    bits = lookup(model.pairs, pair, model.pair_bits, np.inf)
    bits = np.where(np.isinf(bits), model.follow_bits[ids] + model.back_off_bits[pair // len(model.follow_bits)], bits)
    mean = W.sums(bits, found.first) / np.maximum(n_words, 1)
    columns = [n_words, chars, symbols, again, covered]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns] + [pa.array(mean, mask=n_words == 0)],
                                      [c.split()[0] for c in MEASURES.split(", ")])


def measures(docs: DataFrame, model: Model) -> Column:
    """A struct column of MEASURES for each document."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(MEASURES)
    def of_batch(lang: pa.Array, text: pa.Array) -> pa.Array:
        done = [measure_texts(lang[a:b], text[a:b], held.value) for a, b in W.parts(text)]
        return pa.concat_arrays(done) if done else measure_texts(lang, text, held.value)

    return of_batch(F.col("lang").cast("string"), F.col("text").cast("string"))


def base_failed(of: str) -> Column:
    return F.expr(f"{of}.n_words < {MIN_WORDS} or 100 * {of}.n_repeat_words > {MAX_REPEAT_PERCENT} * {of}.n_words")


def with_verdict(docs: DataFrame, measured: DataFrame, of: str) -> DataFrame:
    """Add base_failed and kept to ``docs``, whose column ``of`` holds the measures.

    Each language has a lower and an upper end of its own, which follow from the quartiles of its bits per
    word over all of ``measured`` that pass the plain rules. Chance moves short texts further from the middle,
    so their band is wider. Where a language has no band, the plain rules alone decide.
    """
    quartiles = (measured.where(~base_failed(of)).groupBy(F.col("lang").alias("band_lang"))
                 .agg(F.percentile_approx(f"{of}.bits", [0.25, 0.5, 0.75], 1000).alias("band")))
    near = F.expr(f"{of}.bits between band[1] - {SPREAD} * (band[1] - band[0]) - {CHANCE} / sqrt(greatest({of}.n_words, 1))"
                  f" and band[1] + {SPREAD} * (band[2] - band[1]) + {CHANCE} / sqrt(greatest({of}.n_words, 1))")
    return (docs.join(quartiles, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .withColumn("base_failed", base_failed(of)).withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True))))


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, every measure, base_failed and kept for each document."""
    docs = docs.select("doc_id", F.col("lang").cast("string"), "text")
    measured = docs.select("doc_id", "lang", measures(docs, fit(docs)).alias("m")).persist(StorageLevel.DISK_ONLY)
    return with_verdict(measured, measured, "m").select("doc_id", "m.*", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with the columns they came with, whatever their names."""
    found, lang = measures(docs, fit(docs)).alias("m"), F.col("lang").cast("string").alias("lang")
    judged = with_verdict(docs.select(F.struct(*docs.columns).alias("row"), lang, found), docs.select(lang, found), "m")
    return judged.where("kept").select("row.*")
