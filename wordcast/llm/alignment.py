"""Align the tokens that two tokenizers make of the same texts.

The tokens of both are laid over the bytes of a text.  Where a token of one and
a token of the other end at the same byte, a group ends; tokens whose bytes
overlap are linked.  Over all documents, the ids that are linked in the most
documents belong together, so the links of a text also show how usual its
alignment is.

No token of either tokenizer reaches from one word into the space before the
next.  So a task aligns each distinct word of its documents once.  It works on
Arrow arrays: the token lists are flattened, their byte lengths summed up to
ends, and the ends of both sides joined.  A link is a row of that full outer
join, a group ends where both sides have one.  Documents then refer to words by
number, and each portion of documents brings partial counts of its id pairs,
which Spark adds up and hands back to the portions that need them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.llm.tables import stored

# A word with the white space before it.  It ends before a space or line feed.
WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
SPACE = "▁"
ID_BITS = 32  # A pair of ids is one number: the first id, then the second in so many bits.
WORDS_ALIGNED_AT_ONCE = 20_000
WORDS_COUNTED_AT_ONCE = 50_000
WORDS_A_PORTION = 1_000_000

DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string())])
PORTION = pa.schema([
    ("portion", pa.int64()), ("documents", pa.list_(DOCUMENT)),
    # Numbers of the words of all documents, and how many each document has.
    ("words", pa.list_(pa.int32())), ("document_words", pa.list_(pa.int32())),
    # Numbers of the id pairs linked in all distinct words, and how many each word has.
    ("links", pa.list_(pa.int32())), ("word_links", pa.list_(pa.int32())),
    ("pairs", pa.list_(pa.int64())), ("pair_documents", pa.list_(pa.int32()))])
PORTION_COLUMNS = (
    "portion long, documents array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,"
    "n_links:long,groups_sha256:string>>, words array<int>, document_words array<int>, "
    "links array<int>, word_links array<int>, pairs array<long>, pair_documents array<int>")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string")


class Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {
        chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Two tokenizers: a byte-level one (A) and a sentencepiece model with byte fallback (B)."""

    def __init__(self, first_file: str, second_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core.
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second_file)
        letters, model = byte_characters(), self.second
        tokens = map(self.first.id_to_token, range(self.first.get_vocab_size()))
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in range(model.get_piece_size())]
        if any(re.search(r"\S[ \n]", piece) for piece in pieces):
            raise ValueError(f"{second_file} has tokens that reach into the next word")
        self.first_bytes = pa.array([bytes(letters.get(c, 0) for c in t) for t in tokens])
        self.second_bytes = pa.array([
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else
            b"" if model.is_control(i) or model.is_unknown(i) else piece.encode()
            for i, piece in enumerate(pieces)])
        self.names = pa.array(list(map(str, range(max(len(self.first_bytes), len(pieces))))))

    def encoded(self, words: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The tokens that both make of each word inside a text."""
        first = self.first.encode_batch_fast(words, add_special_tokens=False)
        # B puts a space before a text; the line feed, a token of its own, keeps it apart.
        second = self.second.encode(["\n" + word for word in words], num_threads=1)
        ids = pa.list_(pa.int32())
        return (pa.array([encoding.ids for encoding in first], ids),
                pa.array([tokens[2:] for tokens in second], ids))

    def aligned(self, words: list[str]) -> pa.Table:
        """Per word: whether both sides keep its bytes, token and group figures, and links."""
        first, second = self.encoded(words)
        given = pa.array([word.encode() for word in words], pa.binary())
        good = pc.and_(pc.equal(_joined(self.first_bytes, first), given),
                       pc.equal(_joined(self.second_bytes, second), given))
        none = pa.scalar([], first.type)
        first, second = pc.if_else(good, first, none), pc.if_else(good, second, none)
        last = np.cumsum(np.where(good, pc.binary_length(given), 0))
        sides = []
        for side, lists, pieces in (("a", first, self.first_bytes),
                                    ("b", second, self.second_bytes)):
            ids = lists.flatten()
            # As good words fill their bytes, a running sum over all words gives unique ends.
            ends = pc.cumulative_sum(pc.binary_length(pieces).take(ids).cast(pa.int64()))
            sides.append(pa.table({"end": ends, side: ids}))
        links = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False)
        links = links.sort_by("end").combine_chunks()
        # The last word that begins before a link's end holds it; words without tokens have none.
        word = np.searchsorted(last, links["end"].to_numpy())
        closes = pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"]))
        groups = np.bincount(word[closes.to_numpy()], minlength=len(words))
        sizes = np.bincount(word, minlength=len(words))
        texts = pc.binary_join_element_wise(
            *[_groups(self.names, links[side], closes) for side in "ab"], "|")
        pairs = pc.add(pc.shift_left(pc.fill_null_backward(links["a"]).cast(pa.int64()), ID_BITS),
                       pc.fill_null_backward(links["b"]))
        return pa.table({
            "good": good, "n_a": pc.list_value_length(first), "n_b": pc.list_value_length(second),
            "n_groups": groups, "n_links": sizes,
            "text": pc.binary_join(_lists(groups, texts), ";"), "pairs": _lists(sizes, pairs)})


def _plain(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def _lists(sizes: np.ndarray, values: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Cut an array into lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, _plain(values))


def _joined(pieces: pa.Array, tokens: pa.ListArray) -> pa.Array:
    """The bytes of each list of tokens."""
    return pc.binary_join(_lists(pc.list_value_length(tokens).to_numpy(),
                                 pieces.take(tokens.flatten())), b"")


def _groups(names: pa.Array, ids: pa.ChunkedArray, closes: pa.ChunkedArray) -> pa.Array:
    """The ids of one side, joined by commas per group."""
    present = pc.is_valid(ids)
    last = np.flatnonzero(closes.filter(present).to_numpy())
    return pc.binary_join(_lists(np.diff(last, prepend=-1), names.take(ids.filter(present))), ",")


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of the given sizes."""
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - sizes]


def _document_counts(words: np.ndarray, sizes: np.ndarray, links: pa.ListArray,
                     pairs: int) -> np.ndarray:
    """In how many documents each id pair is linked."""
    counts = np.zeros(pairs, np.int32)
    document = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):  # Whole documents, so that none is counted twice.
        before = int(ends[start] - sizes[start])
        stop = max(start + 1, int(np.searchsorted(ends, before + WORDS_COUNTED_AT_ONCE, "right")))
        part = slice(before, int(ends[stop - 1]))
        linked = links.take(pa.array(words[part]))
        at = document[part][pc.list_parent_indices(linked).to_numpy()]
        found = pa.table({"document": at, "pair": linked.flatten()})
        found = found.group_by(["document", "pair"], use_threads=False).aggregate([])
        found = found.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        counts[found["pair"].to_numpy()] += found["count_all"].to_numpy().astype(np.int32)
        start = stop
    return counts


def _portion(aligner: Aligner, number: int, ids: list[int], words: dict[str, int],
             used: list[np.ndarray]) -> pa.RecordBatch:
    """Everything that the later steps need of one portion of documents, as one row."""
    known = list(words)
    table = pa.concat_tables(aligner.aligned(known[i:i + WORDS_ALIGNED_AT_ONCE]) for i in
                             range(0, max(1, len(known)), WORDS_ALIGNED_AT_ONCE)).combine_chunks()
    good = table["good"].to_numpy()
    used = [numbers if good[numbers].all() else numbers[:0] for numbers in used]
    sizes = np.array([len(numbers) for numbers in used], np.int32)
    numbers = np.concatenate([np.empty(0, np.int32), *used])
    links = _plain(table["pairs"])
    pairs = links.flatten().dictionary_encode()
    word_links = pc.list_value_length(links).to_numpy()
    texts = table["text"].to_pylist()
    digests = [hashlib.sha256(";".join([texts[i] for i in document]).encode()).hexdigest()
               if len(document) else "" for document in map(np.ndarray.tolist, used)]
    figures = [_sums(table[name].to_numpy()[numbers], sizes)
               for name in ("n_a", "n_b", "n_groups", "n_links")]
    counts = _document_counts(numbers, sizes, _lists(word_links, pairs.indices),
                              len(pairs.dictionary))
    documents = pa.StructArray.from_arrays(
        [pa.array(column, field.type) for column, field in
         zip([ids, *figures, digests], DOCUMENT)], fields=list(DOCUMENT))
    row = [documents, numbers, sizes, pairs.indices, word_links, pairs.dictionary, counts]
    return pa.record_batch([pa.array([number], pa.int64()), *[
        _lists(np.array([len(values)]), pa.array(values) if isinstance(values, np.ndarray)
               else values).cast(field.type) for values, field in zip(row, list(PORTION)[1:])]],
        schema=PORTION)


def portions(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Documents aligned word by word, about WORDS_A_PORTION words a row."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first_file, second_file)
        number = TaskContext.get().partitionId() << 32
        ids, words, used, size = [], Numbers(), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = WORD.findall(" " + text.as_py()) if text.is_valid and len(
                    text.as_buffer()) else []
                ids.append(doc_id)
                used.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
                size += len(found)
                if size >= WORDS_A_PORTION:
                    yield _portion(aligner, number, ids, words, used)
                    number += 1
                    ids, words, used, size = [], Numbers(), [], 0
        if ids:
            yield _portion(aligner, number, ids, words, used)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        of_batches, PORTION_COLUMNS)


def _finished(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the links of each document count, and return its row."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].values for name in batch.schema.names if name != "portion"}
            links, words = row["links"].to_numpy(), row["words"].to_numpy()
            columns = []
            for name in ("best", "count"):
                values = row[name].to_numpy(zero_copy_only=False).astype(np.int64)[links]
                per_word = _sums(values, row["word_links"].to_numpy())
                columns.append(pa.array(_sums(per_word[words], row["document_words"].to_numpy())))
            *figures, digests = row["documents"].flatten()
            yield pa.record_batch([*figures, *columns, digests],
                                  names=[part.split()[0] for part in ALIGNED.split(", ")])


def align_tokens(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Figures of the alignment of every document ``(doc_id, text)``.

    ``first_file`` is a byte-level tokenizer file, which gets the text with a
    space in front; ``second_file`` a sentencepiece model, which adds that space
    itself.  ``n_links`` counts pairs of overlapping tokens.  An id pair's count
    is the number of documents that hold it linked: ``count_sum`` adds it up over
    a document's links, and ``n_best`` says for how many of them no other partner
    of the first id has a higher one.  ``groups_sha256`` is the digest of the
    ids, as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those whose bytes one side does not keep, have no
    tokens: zeros and an empty digest.  Repeated rows count as documents of
    their own, other columns are ignored, an empty table gives an empty one.  A
    very long text makes a portion of its own.
    """
    # A few portions a file, as readers load many rows at once.
    table = stored(portions(docs, first_file, second_file), "alignment", maxRecordsPerFile=4)
    pairs = table.select("portion", F.posexplode("pairs").alias("at", "pair"), "pair_documents")
    pairs = pairs.select("portion", "at", "pair", F.get("pair_documents", "at").alias("documents"))
    same_first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(same_first))
    # As many as a portion has distinct pairs, in their order.
    known = F.sort_array(F.collect_list(F.struct("at", "count", "best")))
    answers = pairs.select("portion", "at", "pair").join(counts, "pair").groupBy("portion").agg(
        known.alias("known")).select("portion", "known.count", "known.best")
    none = F.array().cast("array<long>")
    answered = table.drop("pairs", "pair_documents").join(answers, "portion", "left")
    return answered.withColumns({
        "count": F.coalesce("count", none), "best": F.coalesce("best", none.cast("array<boolean>")),
    }).mapInArrow(_finished, ALIGNED)


def align_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table under byte_bpe_50k.json and piece_bpe_32k.model in $TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files)
