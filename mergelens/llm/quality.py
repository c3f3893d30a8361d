"""Quality rules: repetition and length limits, and the perplexity of a word model with bands per language.

Spark counts the words of all texts. Those of more than one document are kept as sorted hashes with their counts, in
sharded files in the shared folder, which grow with the vocabulary; tasks look words up there block by block. What a
document adds to the counts itself is left out when it is scored. Words that no other document has are judged by their
spelling: a modified Kneser-Ney model over runs of four symbols out of 64, at most 2**24 runs.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.rows import add_columns, whole_text
from mergelens.session import fresh_path

ORDER, BITS = 4, 6
#: ASCII marks with a symbol of their own; the others share one.
MARKS = ".,!?'\"-#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS_COUNTED = "#*$%&|<>"
#: A document is rejected this many robust standard deviations from its language's median, below or above.
LOWER, UPPER = 4.0, 5.0
#: Smallest standard deviation assumed, in bits per word.
LEAST_SPREAD = 0.2
#: Weight of the spelling against the counts, as a share of all counted words.
SPELLING = 0.02
#: Rows whose words are looked up together, and words of the model in memory at once.
LOOKED_UP, BLOCK = 4_000, 1 << 18
#: Bytes of text whose runs are counted at once.
COUNTED = 1 << 23


def symbol_table() -> np.ndarray:
    """Symbol of each byte: small letters, then one for capitals, digits, blanks, other white space, marks, the rest."""
    table = np.full(256, 45, np.int32)
    for first, letters in ((0, string.ascii_lowercase), (30, MARKS)):
        for i, letter in enumerate(letters):
            table[ord(letter)] = first + i
    for symbol, letters in ((26, string.ascii_uppercase), (27, string.digits), (28, " "), (29, SPACE[1:])):
        table[list(letters.encode())] = symbol
    table[128:] = 46 + np.arange(128) % 18
    return table


SYMBOLS = symbol_table()


def runs(text: str) -> np.ndarray:
    """Code of the run that ends at each byte of a text; line ends stand before the first byte."""
    symbols = SYMBOLS[np.frombuffer(b"\n" * (ORDER - 1) + text.encode(), np.uint8)]
    size = len(symbols) - ORDER + 1
    return sum(symbols[i:i + size] << BITS * (ORDER - 1 - i) for i in range(ORDER))


def count_runs(docs: DataFrame, text_col: str) -> DataFrame:
    """(run, count) over all texts."""
    def count(batches):
        for batch in batches:
            waiting, held = [], 0
            texts = batch.column(0).to_pylist()
            for i, text in enumerate(texts):
                waiting.append(runs(text))
                held += len(waiting[-1])
                if held >= COUNTED or i == len(texts) - 1:
                    counts = np.bincount(np.concatenate(waiting), minlength=1)
                    seen = np.flatnonzero(counts)
                    waiting, held = [], 0
                    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])],
                                                     names=["run", "count"])

    return docs.select(whole_text(text_col)).mapInArrow(count, "run int, count long").groupBy("run").agg(
        F.sum("count").alias("count"))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The same 64-bit hash for a word in every process."""
    return pd.util.hash_array(np.array(words, object), categorize=False).view(np.int64)


def summed(words: list[np.ndarray], *numbers: list[np.ndarray]) -> list[np.ndarray]:
    """Each different word once, in order, with the sums of its numbers."""
    known, at = np.unique(np.concatenate(words), return_inverse=True)
    return [known, *(np.bincount(at, np.concatenate(n), len(known)).astype(np.int64) for n in numbers)]


def write_words(docs: DataFrame, text_col: str, path: str) -> None:
    """Write (word, count) of all words that more than one row has, in shards sorted by the word's hash."""
    names = ["word", "count", "docs"]

    def count(batches):
        for batch in batches:
            words, counts, held = [], [], 0
            texts = batch.column(0)
            for i, text in enumerate(texts):
                if split := text.as_py().encode().split():
                    known, often = np.unique(word_hashes(split), return_counts=True)
                    words.append(known)
                    counts.append(often)
                    held += len(known)
                if words and (held >= COUNTED >> 4 or i == len(texts) - 1):
                    columns = summed(words, counts, [np.ones(len(w)) for w in words])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
                    words, counts, held = [], [], 0

    docs.select(whole_text(text_col)).mapInArrow(count, "word long, count long, docs long").groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")).where("docs > 1").select(
        "word", "count").sortWithinPartitions("word").write.parquet(path)


def look_up(path: str, words: np.ndarray) -> np.ndarray:
    """Counts of sorted, different words in the files of ``write_words``, which are read in blocks."""
    counts = np.zeros(len(words), np.int64)
    files, folder = fs.FileSystem.from_uri(path)
    for info in files.get_file_info(fs.FileSelector(folder)) if len(words) else []:
        if info.base_name.endswith(".parquet"):
            with files.open_input_file(info.path) as file:
                for block in pq.ParquetFile(file).iter_batches(BLOCK):
                    known, often = (c.to_numpy() for c in block.columns)
                    at = np.minimum(np.searchsorted(words, known), len(words) - 1)
                    hit = words[at] == known
                    counts[at[hit]] = often[hit]
    return counts


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(1, int((counts == c).sum())) for c in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .05, .05, .05],
                   [0, .95, 1.9, 2.8])


class Model:
    """Log2 probabilities of runs; per order sorted codes, and the weight that each context leaves to shorter runs."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        by_order = {ORDER: (codes, counts)}
        for order in range(ORDER - 1, 0, -1):  # shorter runs count the different symbols before them
            by_order[order] = np.unique(by_order[order + 1][0] & ((1 << BITS * order) - 1), return_counts=True)
        self.orders = []
        for order in range(1, ORDER + 1):
            codes, counts = by_order[order]
            contexts, at = np.unique(codes >> BITS, return_inverse=True)
            taken, total = discounts(counts)[np.minimum(counts, 3)], np.bincount(at, counts, len(contexts))
            left = np.bincount(at, taken, len(contexts)) / total
            shorter = 2.0 ** self.score(codes & ((1 << BITS * (order - 1)) - 1))
            self.orders.append((codes, np.log2((counts - taken) / total[at] + left[at] * shorter), contexts,
                                np.log2(left)))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Log2 probability of the last symbol of each run of the longest order known so far."""
        out, rest = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(len(self.orders), 0, -1):
            known, scores, contexts, left = self.orders[order - 1]
            if not len(rest) or not len(known):
                break
            mine = codes[rest] & ((1 << BITS * order) - 1)
            at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
            hit = known[at] == mine
            out[rest[hit]] += scores[at[hit]]
            rest, mine = rest[~hit], mine[~hit] >> BITS
            at = np.minimum(np.searchsorted(contexts, mine), len(contexts) - 1)
            out[rest] += np.where(contexts[at] == mine, left[at], 0)
        out[rest] -= BITS
        return out


def bits_per_word(text: str, words: list[bytes], hashes: np.ndarray, model: Model, known: np.ndarray,
                  counts: np.ndarray, total: int) -> float:
    """Mean bits of a text's words, given how often all texts have the ``known`` words."""
    if not words:
        return 0.0
    codes = runs(text)
    blank = np.isin(codes & ((1 << BITS) - 1), SYMBOLS[list(SPACE.encode())])
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    ends = np.append(np.flatnonzero(blank & np.append(False, ~blank[:-1])) + 1, len(codes))[:len(starts)]
    scores = np.append(0, np.cumsum(model.score(codes)))
    mine, at, own = np.unique(hashes, return_inverse=True, return_counts=True)
    others = np.maximum(counts[np.searchsorted(known, mine)] - own, 0)[at]
    # in logarithms, since the chance of a long word's spelling may be too small for a float
    spelled = np.log2(SPELLING * max(total, 1)) + scores[ends] - scores[starts]
    with np.errstate(divide="ignore"):
        return float(np.log2((1 + SPELLING) * max(total, 1)) - np.logaddexp2(np.log2(others), spelled).mean())


def measure(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeated runs of three."""
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(SPACE):
            repeated_lines += line in seen
            seen.add(line)
    repeated_words = 0
    if len(words) > 3:
        ids = np.array([hash(w) for w in words], np.int64).view(np.uint64)
        triples = ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1] * np.uint64(0xD6E8FEB86659FD93) + ids[2:]
        _, at, counts = np.unique(triples, return_inverse=True, return_counts=True)
        often = counts[at] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(often) + shift] |= often
        repeated_words = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS_COUNTED)),
            repeated_lines, repeated_words)


def judge(docs: DataFrame, text_col: str = "text", language_col: str = "lang",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with what the rules measure, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or with more than half of its words in repeated runs of
    three. Of the others, it is kept if its bits per word (the logarithm of its perplexity) lie within the bands of
    its language, which are set around the median of that language's documents. A null language is one of its own; a
    null text is empty. Repeated rows and keys stay as they are. Input columns with the names of new ones are replaced;
    ``keep`` names those to return (default: all).
    """
    spark = docs.sparkSession
    counted = count_runs(docs, text_col).toPandas().sort_values("run")  # 2**24 rows at most
    sent = spark.sparkContext.broadcast(Model(counted["run"].to_numpy(), counted["count"].to_numpy()))
    words_path = fresh_path(spark, "quality-words")
    write_words(docs, text_col, words_path)
    total = spark.read.parquet(words_path).agg(F.sum("count")).first()[0] or 0
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [*(T.StructField(n, T.LongType()) for n in names), T.StructField("bits", T.DoubleType()),
              T.StructField("__language", T.StringType())]

    def make():
        def compute(texts: list[str], languages: list[str | None]) -> list[pa.Array]:
            different = [np.unique(word_hashes(t.encode().split())) for t in texts]
            known = np.unique(np.concatenate([np.empty(0, np.int64), *different]))
            del different
            counts, rows = look_up(words_path, known), []
            for text in texts:
                words = text.encode().split()
                rows.append((*measure(text, words), bits_per_word(text, words, word_hashes(words), sent.value, known,
                                                                  counts, total)))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            return [*(pa.array(c, pa.float64() if i == 5 else pa.int64()) for i, c in enumerate(columns)),
                    pa.array(languages, pa.string())]
        return compute

    language = F.col(f"`{language_col}`").cast("string")
    path = fresh_path(spark, "quality")
    add_columns(docs, [whole_text(text_col), language], fields, make, keep, LOOKED_UP).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ).write.parquet(path)
    measured = spark.read.parquet(path)
    bands_path = fresh_path(spark, "quality-bands")  # once written, their size tells Spark how to join them
    measured.where("not base_failed").groupBy(F.col("__language").alias("__of")).agg(
        F.percentile_approx("bits", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias("__quartiles")
    ).write.parquet(bands_path)
    bands = spark.read.parquet(bands_path)
    # half the distance between the quartiles is 0.6745 standard deviations
    spread = F.greatest((F.col("__quartiles")[2] - F.col("__quartiles")[0]) / 1.349, F.lit(LEAST_SPREAD))
    off = (F.col("bits") - F.col("__quartiles")[1]) / spread
    return measured.join(bands, F.col("__language").eqNullSafe(F.col("__of")), "left").withColumn(
        "kept", ~F.col("base_failed") & off.between(-LOWER, UPPER)).drop("__language", "__of", "__quartiles")


def drop_low_quality(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = judge(docs.select(whole, F.col(f"`{text_col}`").alias("text"), F.col(f"`{language_col}`").alias("lang")),
                   keep=["row"])
    return judged.where("kept").select("row.*")


def document_quality(documents: DataFrame) -> DataFrame:
    """Per document what the quality rules measure, and whether it stays."""
    return judge(documents, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits")
