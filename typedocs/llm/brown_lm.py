"""A Brown class-based bigram model: learned on a corpus of any size, scoring whole texts.

The probability of a word is that of its class after the class of the word
before, times that of the word within its class, mixed with its plain frequency.

1. Texts are turned into blocks: a vocabulary of their own and numbers into it,
   written once. All further passes are array operations on these blocks.
2. Exchange clustering deals the most frequent words over classes, more of both
   for a larger vocabulary: each word
   moves to the class that raises the likelihood most, until none moves. It
   needs only the table of their bigrams, which Spark counts over all blocks.
3. Every other word joins the class that tells most about its neighbours. In
   each block, these words are dealt again by their neighbours' new classes;
   the majority of a word's occurrences over all blocks decides. A word that
   never has a neighbour with a class joins the largest one.
4. Word counts and classes are joined back to the vocabularies of the blocks,
   so no task needs a vocabulary larger than its own texts. Files hold a few
   blocks each and tasks open one at a time, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from typedocs.llm.texts import map_texts, written

#: Words dealt by exchange over the counts of all texts, and classes, for a vocabulary of a million; both grow with its size.
SEEDS, CLASSES = 1000, 64
#: Times that all other words are dealt anew in each block, after their first class.
ROUNDS = 2
#: Words of a block that are dealt at once.
PART = 2048
#: Weight of the class model against plain word frequency.
CLASS_WEIGHT = 0.95
BLOCK_BYTES = 8_000_000
#: Blocks in a file. Parquet holds about a hundred rows in memory before it looks at their size, and readers take up whole files.
FILE_BLOCKS = 4
BLOCKS = (
    "block bigint, doc_ids array<bigint>, lengths array<int>, learned array<boolean>, tokens binary, "
    "words array<binary>, counts array<int>"
)
#: The end of a text is a token of its own; no word holds white space.
END = b"\n"
#: What the names of class bigrams begin with among the words.
PAIR = b"\n\n"


def _blocks(docs: DataFrame, learn: Column, id_col: str, text_col: str) -> DataFrame:
    """Texts in blocks: numbers of their tokens (``END`` is 0) and, for each word of the block, its count in texts to learn from."""

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        number, held, made = {END: 0}, 0, 0
        ids, learned, parts = [], [], []

        def block() -> list[list]:
            tokens, lengths = np.concatenate(parts), [len(x) for x in parts]
            counts = np.bincount(tokens[np.repeat(np.array(learned, bool), lengths)], minlength=len(number))
            own = (TaskContext.get().partitionId() << 32) + made
            row = (own, ids, lengths, learned, _packed(tokens), list(number), counts)
            return [[value] for value in row]

        for doc_ids, texts, use in batches:
            for i, text, flag in zip(doc_ids, texts, use, strict=True):
                words = text.lower().split()
                for word in filterfalse(number.__contains__, set(words)):
                    number[word] = len(number)
                parts.append(np.fromiter(map(number.__getitem__, [*words, END]), np.int32, len(words) + 1))
                ids.append(i)
                learned.append(bool(flag))
                held += len(text) + 100
                if held >= BLOCK_BYTES:
                    yield block()
                    number, held, made = {END: 0}, 0, made + 1
                    ids, learned, parts = [], [], []
        if ids:
            yield block()

    return map_texts(docs.withColumn("_learn", learn), work, BLOCKS, id_col, text_col, ("_learn",))


def _packed(tokens: np.ndarray) -> bytes:
    """Token numbers compressed: all lowest bytes first, then all second ones and so on, as the higher ones are mostly zero."""
    from zstandard import ZstdCompressor

    return ZstdCompressor(level=1).compress(tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of a block, and whether each belongs to a text to learn from."""
    from zstandard import ZstdDecompressor

    planes = np.frombuffer(ZstdDecompressor().decompress(row["tokens"]), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel(), np.repeat(np.array(row["learned"], bool), row["lengths"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The blocks of Arrow batches, of which only one at a time is turned into Python values."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _seed_bigrams(blocks: DataFrame, seeds: list[bytes]) -> np.ndarray:
    """How often each seed word follows each other one; the end of a text is the last of them."""
    size = len(seeds) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = {word: k for k, word in enumerate([*seeds, END])}, np.zeros(size * size, np.int64)
        for row in _rows(batches):
            tokens, learned = _opened(row)
            seed = np.array([place.get(word, -1) for word in row["words"]])[tokens]
            both = learned[1:] & learned[:-1] & (seed[1:] >= 0) & (seed[:-1] >= 0)
            total += np.bincount(seed[:-1][both] * size + seed[1:][both], minlength=size * size)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    found = blocks.select("tokens", "learned", "lengths", "words").mapInArrow(count, "cell bigint, n bigint")
    table = found.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # at most one row for each two seeds
    bigrams = np.zeros(size * size)
    bigrams[table["cell"].to_numpy(int)] = table["n"]
    return bigrams.reshape(size, size)


def model_size(vocabulary: int) -> tuple[int, int]:
    """How many seed words and classes suit this many distinct words."""
    scale = max(vocabulary, 1) ** (1 / 3) / 100
    return max(100, round(SEEDS * scale)), max(8, round(CLASSES * scale))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """Deal words over ``classes`` so that class bigrams tell most; the last word, the end of a text, keeps class 0 to itself.

    Ends when a sweep over all words moves none, or after ``sweeps``.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    words = len(bigrams)
    own = 1 + np.arange(words) % (classes - 1)
    own[-1] = 0
    member = np.eye(classes)[own]
    table = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = False
        for w in range(words - 1):
            old = own[w]
            after, before, itself = bigrams[w] @ member, bigrams[:, w] @ member, bigrams[w, w]
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            columns, rows = f(table + before[:, None]) - f(table), f(table + after) - f(table)
            diagonal = np.diag(table)
            gain = columns.sum(axis=0) - np.diag(columns) + rows.sum(axis=1) - np.diag(rows) + f(diagonal + after + before.T + itself) - f(diagonal)
            for sums, more in ((table.sum(axis=0), before.sum() + itself), (table.sum(axis=1), after.sum() + itself)):
                gain -= f(sums + more) - f(sums)
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            moved |= new != old
            own[w] = new
            member[w] = 0
            member[w, new] = 1
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
        if not moved:
            break
    return own


def _votes(blocks: DataFrame, seeds: dict[bytes, int], table: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """For each block: the class in which each word tells most about its neighbours there, how many occurrences say so, and the class bigrams that follow.

    ``table`` has the class bigrams of the ``seeds``. At first only these count as
    neighbours, then for ``rounds`` times all words by the classes they have got.
    A word that still has none is given the largest class, and no occurrence says so.
    """
    classes, steps = len(table), _smoothed(table)
    share = (table.sum(axis=0) + 1) / (table.sum() + classes)
    tells = np.log(steps / share).astype(np.float32)
    largest = 1 + int(share[1:].argmax())

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens, learned = _opened(row)
            fixed = np.array([seeds.get(word, classes) for word in row["words"]])
            own, dealt, beside = fixed, fixed == classes, []
            parts = np.arange(0, len(own) + PART, PART)
            for here, other, log in ((slice(1, None), slice(None, -1), tells), (slice(None, -1), slice(1, None), tells.T)):
                use = np.flatnonzero(learned[here] & dealt[tokens[here]])
                use = use[np.argsort(tokens[here][use])]
                words = tokens[here][use]
                beside.append((words, tokens[other][use], np.searchsorted(words, parts), np.vstack([log, np.zeros(classes, np.float32)])))
            for _ in range(1 + rounds):
                told, chosen = ~dealt, []
                for k, first in enumerate(parts[:-1]):  # a part of the words at a time, so that its counts stay in the cache
                    best = np.zeros((PART, classes), np.float32)
                    for words, others, bounds, log in beside:
                        part = slice(bounds[k], bounds[k + 1])
                        near = own[others[part]]
                        told[words[part][near < classes]] = True
                        counts = np.bincount((words[part] - first) * (classes + 1) + near, minlength=PART * (classes + 1))
                        best += counts.astype(np.float32).reshape(PART, -1) @ log
                    best[:, 0] = -np.inf
                    chosen.append(best.argmax(axis=1))
                own = np.where(dealt, np.where(told, np.concatenate(chosen)[: len(own)], classes), fixed)
            own = np.where(told, own, largest)
            votes = np.where(told, row["counts"], 0)
            both = learned[1:] & learned[:-1]
            pairs = np.bincount(own[tokens[:-1][both]] * classes + own[tokens[1:][both]], minlength=classes * classes)
            arrays = [pa.array([x], pa.list_(kind)) for x, kind in ((row["words"], pa.binary()), (row["counts"], pa.int32()), (votes, pa.int32()), (own, pa.int32()), (pairs, pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["words", "counts", "votes", "classes", "pairs"])

    chosen = blocks.select("tokens", "learned", "lengths", "words", "counts")
    return chosen.mapInArrow(vote, "words array<binary>, counts array<int>, votes array<int>, classes array<int>, pairs array<int>")


def _smoothed(counts: np.ndarray) -> np.ndarray:
    """Rows of probabilities, every one above zero."""
    share = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    return (counts + share) / (counts.sum(axis=1, keepdims=True) + 1)


def class_model_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, learned from the rows where ``learn`` is true.

    Words are lower-cased (A-Z); each text ends with one more token. Returns the
    id, ``learned``, ``n_tokens``, ``n_known`` (tokens met in learning),
    ``train_tokens``, ``base_score`` (word frequencies with one added) and
    ``score`` (the class model). A null text counts as empty: the end alone.
    Repeated rows are learned and scored each. Without any text to learn from,
    all tokens are unknown and equally likely.
    """
    blocks = written(_blocks(docs, F.coalesce(learn, F.lit(False)), id_col, text_col), "blocks", FILE_BLOCKS)
    vocabulary = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
    ranked = vocabulary.groupBy("w.words").agg(F.sum("w.counts").alias("n")).where(F.col("words") != F.lit(END))
    n_seeds, n_classes = model_size(vocabulary.agg(F.approx_count_distinct("w.words")).first()[0])
    seeds = [bytes(row.words) for row in ranked.orderBy(F.desc("n"), "words").limit(n_seeds).collect()]
    bigrams = _seed_bigrams(blocks, seeds)
    own = exchange(bigrams, n_classes)
    member = np.eye(n_classes)[own]
    votes = _votes(blocks, dict(zip([*seeds, END], own.tolist(), strict=True)), member.T @ bigrams @ member)
    # Class bigrams go with the words, under names that no word has, so that texts are read once for both.
    pair = lambda n, cell: F.struct(F.concat(F.lit(PAIR), cell.cast("string").cast("binary")).alias("words"), n.alias("counts"), F.lit(0).alias("votes"), cell.alias("classes"))
    voted = votes.select(F.inline(F.concat(F.arrays_zip("words", "counts", "votes", "classes"), F.transform("pairs", pair)))).where("counts > 0")
    # Dealt by word once, which serves both groupings: a block has one row for each word, so there is little to sum up before.
    by_class = voted.repartition("words").groupBy("words", "classes").agg(F.sum("counts").alias("n"), F.sum("votes").alias("votes"))
    dealt = written(by_class.groupBy("words").agg(F.sum("n").alias("n"), F.max_by("classes", F.struct("votes", "n", "classes")).alias("class")), "words")
    is_pair = F.col("words").startswith(F.lit(PAIR))
    words = dealt.where(~is_pair)

    steps = np.zeros(n_classes * n_classes)
    for row in dealt.where(is_pair).collect():  # classes squared
        steps[row["class"]] = row.n
    steps = _smoothed(steps.reshape(n_classes, n_classes))
    totals = {row["class"]: (row.n, row.distinct) for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    n_all, n_distinct = (sum(x[k] for x in totals.values()) for k in (0, 1))
    class_sizes = np.array([max(1, totals.get(k, (0, 0))[0]) for k in range(n_classes)])

    own_words = blocks.select("block", F.posexplode("words").alias("number", "words"))
    known = own_words.join(words, "words").select(F.col("block").alias("in_block"), "number", "n", "class")
    scored = blocks.select("block", "doc_ids", "lengths", "learned", "tokens", F.size("words").alias("n_words"))

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        names = [id_col, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        after = np.vstack([steps, steps.mean(axis=0)])  # the last row: after a word not met in learning
        row = block.to_pylist()[0]
        tokens, _ = _opened(row)
        n, own = np.zeros(row["n_words"]), np.full(row["n_words"], n_classes)
        at = known["number"].to_numpy()
        n[at], own[at] = known["n"].to_numpy(), known["class"].to_numpy()
        lengths = np.array(row["lengths"])
        starts = np.cumsum(lengths) - lengths
        plain, classes = (n + 1) / (n_all + n_distinct + 1), own[tokens]
        before = np.r_[0, classes[:-1]]
        before[starts] = 0  # a text begins as after the end of another
        within = np.where(own < n_classes, n / np.r_[class_sizes, 1][own], 0)
        by_class = np.c_[after, np.zeros(n_classes + 1)][before, classes] * within[tokens] * (1 - 1 / (n_all + n_distinct + 1))
        # What is not met in learning counts as one unknown word, with the same probability in both scores.
        mixed = np.where((n > 0)[tokens], CLASS_WEIGHT * by_class + (1 - CLASS_WEIGHT) * plain[tokens], plain[tokens])
        sums = [np.add.reduceat(x, starts) for x in ((n > 0)[tokens].astype(int), np.log10(plain)[tokens], np.log10(mixed))]
        columns = [pa.array(row["doc_ids"], pa.int64()), row["learned"], lengths.astype(int), sums[0], np.full(len(lengths), n_all), *sums[1:]]
        return pa.table([pa.array(x) for x in columns], names=names)

    result = f"{id_col} bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return scored.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(score, result)
