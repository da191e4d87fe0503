"""Phrases whose words occur together far more often than apart.

Phrases grow word by word, as in set-oriented mining.  The relation of
occurrences holds, for every phrase, the places where it starts.  It is kept
sorted by place, so merging it with the relation of single words gives every
phrase with the word that follows it in the same piece of text.  These longer
phrases are counted, and a semi-join leaves only frequent ones to be extended
further: a phrase is never more frequent than its parts.

Occurrences are stored in chunks of a few million words of one language.  A
chunk counts its own phrases before anything is shuffled.  For the semi-join
the frequent phrases go to all chunks as one bitmap of set size, by hash.  It
may let through a phrase that is not frequent, which the next count then finds
out, but never drops one.  Where there are too many for the bitmap, phrases are
joined row by row.

Texts are lower-cased (A to Z) and cut into pieces at punctuation and line
ends; phrases do not cross pieces.  Null texts are empty, a null language is
``und``, and repeated rows count each time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.tokens import slices
from tripscope.operators.lineage import checkpoint_dir, cut_lineage
from tripscope.operators.ranking import with_positions
from tripscope.sources.tables import read_table

CHUNK = 4_000_000  # words
BREAK = b"\xff"  # between pieces; no text in UTF-8 holds this byte
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" ")
BROADCAST_ROWS = 2_000_000
FILTER_BITS = 26  # the bitmap has 2 to the power of this many bits: 8 MB
FILTERED = 1 << FILTER_BITS - 3  # phrases it serves; one in eight others then passes
RELATION = "chunk bigint, words binary, starts binary"


def packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<i4").tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i4")


class _Numbers(dict):
    """Numbers words as they are met; the break is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(docs: DataFrame, size: int) -> DataFrame:
    """``chunk``, ``lang``, the chunk's distinct ``words`` with their ``counts``, and ``places``: the number of the word at each place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
        chunk = TaskContext.get().partitionId() << 32
        waiting = 0

        def done() -> Iterator[pa.RecordBatch]:
            nonlocal chunk
            for lang, (numbers, parts) in held.items():
                places = np.concatenate(parts)
                counts = np.bincount(places, minlength=len(numbers))[1:]
                words = [w.decode() for w in list(numbers)[1:]]
                row = [[chunk], [lang], [words], [counts], [packed(places)]]
                types = pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()
                yield pa.record_batch([pa.array(c, t) for c, t in zip(row, types)], names=["chunk", "lang", "words", "counts", "places"])
                chunk += 1
            held.clear()

        for batch in slices(batches, 100):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                numbers, parts = held.setdefault(lang, (_Numbers({BREAK: 0}), []))
                words = text.encode().lower().translate(PIECE_ENDS).replace(BREAK, b" \xff ").split()
                parts.append(np.fromiter(map(numbers.__getitem__, [*words, BREAK]), np.int32, len(words) + 1))
                waiting += len(words)
                if waiting >= size:
                    yield from done()
                    waiting = 0
        yield from done()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "chunk bigint, lang string, words array<string>, counts array<bigint>, places binary")


def _marked(candidates: DataFrame, frequent: DataFrame, key: list[str], *kept: str) -> DataFrame:
    """``chunk`` and ``found``: what is ``kept`` of each of its candidates that is frequent."""
    small = frequent.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    known = F.broadcast(frequent) if small else frequent
    found = candidates.join(known, key, "inner" if "id" in kept else "left_semi")
    return found.groupBy("chunk").agg(F.collect_list(F.struct(*kept)).alias("found"))


def _numbered(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for the phrase at each start, equal where all its words are."""
    number = words[starts].astype(np.int64)
    for i in range(1, length):
        number = np.unique(number << 32 | words[starts + i], return_inverse=True)[1]
    return number


def _bit(words: list[np.ndarray]) -> np.ndarray:
    """The place in the bitmap of phrases given by their first words, second words and so on."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for word in words:
        mixed = (mixed ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _bitmap(frequent: DataFrame, length: int) -> Broadcast:
    """The bitmap of ``frequent`` phrases (``head``, and ``tail`` beyond two words), for every task."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [batch[c].to_numpy() for c in batch.schema.names]
            at = _bit([part for pair in pairs for part in (pair >> 32, pair & 0xFFFFFFFF)][:length])
            yield pa.record_batch([pa.array(at >> 6), pa.array(np.left_shift(np.int64(1), at & 63))], names=["part", "bits"])

    parts = frequent.mapInArrow(placed, "part bigint, bits bigint").groupBy("part").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(bits)


def _merged(row: dict[str, pa.Scalar], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words by place, and the starts of phrases of ``length`` whose first words are frequent together, as are their last."""
    words, starts = unpacked(row["words"].as_py()), np.cumsum(unpacked(row["starts"].as_py()))
    if length == 2:
        starts = np.flatnonzero(words >= 0)
    starts = starts[words[starts + length - 1] >= 0]  # a chunk ends in a break, so there is always a place after
    if length > 2:
        shorter = np.zeros(len(words) + 1, bool)
        shorter[np.cumsum(unpacked(row["starts"].as_py()))] = True
        starts = starts[shorter[starts + 1]]
    return words, starts


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i] for name in batch.schema.names}


def _relation_row(chunk: pa.Scalar, words: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Starts are kept as distances, which take far less room.  The relation of single words is ``words`` itself."""
    columns = [pa.array([chunk.as_py()]), *(pa.array([packed(x)], pa.binary()) for x in (words, np.diff(starts, prepend=0)))]
    return pa.record_batch(columns, names=["chunk", "words", "starts"])


def frequent_phrases(docs: DataFrame, longest: int = 4, at_least: int = 30, chunk_words: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words, four at most, that occur ``at_least`` times, and the words of each language.

    The first table has ``lang``, ``phrase``, ``length`` and ``f``, the second
    ``lang`` and ``n``.
    """
    if not 1 <= longest <= 4:
        raise ValueError("longest must be 1 to 4")
    path = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/words-by-place-{uuid.uuid4().hex}"
    _chunks(docs, chunk_words).write.parquet(path)
    chunks = docs.sparkSession.read.parquet(path)
    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "w"))
    words = words.select("chunk", "lang", (F.col("number") + 1).alias("number"), F.col("w.words").alias("phrase"), F.col("w.counts").alias("f"))
    sizes = chunks.select("lang", F.explode("counts").alias("f")).groupBy("lang").agg(F.sum("f").alias("n"))

    known = words.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= at_least)
    # Frequent words get small ids, which compress well.
    single = cut_lineage(with_positions(known, [-F.col("f"), "lang", "phrase"], name="id"))
    phrases = single.select("lang", "phrase", F.lit(1).alias("length"), "f")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            places = unpacked(row["places"].as_py())
            ids = np.full(int(places.max()) + 1, -1, np.int32)
            found = row["found"].values
            ids[found.field("number").to_numpy()] = found.field("id").to_numpy()
            yield _relation_row(row["chunk"], ids[places], places[:0])

    marks = _marked(words, single.select("lang", "phrase", "id"), ["lang", "phrase"], "number", "id")
    relation = chunks.select("chunk", "places").join(marks, "chunk").mapInArrow(first, RELATION)
    for length in range(2, longest + 1):
        relation = cut_lineage(relation)

        def counted(batches: Iterator[pa.RecordBatch], length: int = length) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                words, starts = _merged(row, length)
                number, at, counts = np.unique(_numbered(words, starts, length), return_index=True, return_counts=True)
                ids = [words[starts[at] + i].astype(np.int64) if i < length else np.full(len(at), -1) for i in range(4)]
                chunk = np.full(len(at), row["chunk"].as_py())
                columns = [chunk, at.astype(np.int32), ids[0] << 32 | ids[1], ids[2] << 32 | ids[3] & 0xFFFFFFFF, counts]
                yield pa.record_batch([pa.array(c) for c in columns], names=["chunk", "number", "head", "tail", "f"])

        candidates = relation.mapInArrow(counted, "chunk bigint, number int, head bigint, tail bigint, f bigint")
        key = ["head", "tail"] if length > 2 else ["head"]
        found = cut_lineage(candidates.groupBy(*key).agg(F.sum("f").alias("f")).where(F.col("f") >= at_least))
        named = found
        for i in range(length):
            own = F.col(key[i // 2])
            own = (F.shiftright(own, 32) if i % 2 == 0 else own.bitwiseAND(0xFFFFFFFF)).cast("int")
            word = single.select(F.col("id").alias(f"_id{i}"), F.col("phrase").alias(f"_word{i}"), *(["lang"] if i == 0 else []))
            named = named.withColumn(f"_id{i}", own).join(word, f"_id{i}")
        text = F.concat_ws(" ", *(f"_word{i}" for i in range(length)))
        phrases = phrases.unionByName(named.select("lang", text.alias("phrase"), F.lit(length).alias("length"), "f"))
        if length == longest:
            break

        frequent = found.select(*key)
        bitmap = _bitmap(frequent, length) if frequent.count() <= FILTERED else None

        def extended(batches: Iterator[pa.RecordBatch], length: int = length, bitmap: Broadcast | None = bitmap) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                words, starts = _merged(row, length)
                if bitmap:
                    at = _bit([words[starts + i] for i in range(length)])
                    kept = (bitmap.value[at >> 6] >> (at & 63) & 1).astype(bool)
                else:
                    number = _numbered(words, starts, length)
                    marked = np.zeros(len(number) + 1, bool)
                    marked[number[row["found"].values.field("number").to_numpy()]] = True
                    kept = marked[number]
                yield _relation_row(row["chunk"], words, starts[kept])

        marks = relation if bitmap else relation.join(_marked(candidates, frequent, key, "number"), "chunk")
        relation = marks.mapInArrow(extended, RELATION)
    return cut_lineage(phrases), sizes


def _exact(number: Column | str) -> Column:
    """As a decimal, whose products do not overflow."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(38,0)")


def _parts(phrase: str, first: Column, count: Column) -> Column:
    """``count`` words of ``phrase`` from word ``first`` on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def scored_phrases(phrases: DataFrame, held: int = 80) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of all phrases of two words and more.

    A phrase is cut where its parts explain it best, which gives the lowest
    score.  Phrases go that lie within a longer one with at least ``held``
    percent of their occurrences.
    """
    counts = phrases.select("lang", "phrase", "f")
    longer = phrases.where("length > 1").withColumnRenamed("f", "a")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", _parts("phrase", F.lit(1), F.col("k"))).withColumn("right", _parts("phrase", F.col("k") + 1, F.col("length")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cuts = cuts.withColumns({"_over": 2_000_000 * _exact("a"), "_under": _exact("l") + _exact("r")})
    best = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(best)

    inside = longer.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inside = inside.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inside = inside.groupBy("lang", _parts("phrase", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    mostly = F.coalesce(100 * _exact("around") >= held * _exact("a"), F.lit(False))
    return scored.join(inside, ["lang", "phrase"], "left").where(~mostly).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, at_least: int = 30) -> DataFrame:
    """The ``top`` phrases of every language in ``docs`` (``lang``, ``text``) by score, with their ``rank``."""
    phrases, sizes = frequent_phrases(docs, longest, at_least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in every language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
