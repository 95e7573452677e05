"""Format conversations as prefix trees of tokens.

Conversations that begin with the same turns share them.  A node is a run of
turns that the same conversations pass through, so even a very long
conversation has few nodes.  The tokens of a node are emitted once,
depth-first, in the sequence of its tree.  A node carries the position its tokens have in
the conversation, and the intervals of the sequence that hold its ancestors,
which are all it may attend to besides itself.

A turn is written as ``[INST]role\\n[/INST]text\\n</s>``.  Where such a control
string occurs in a role or text, a backslash goes in front of it; reading takes
that one away again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from wordcast.llm.running import with_total_before
from wordcast.llm.tables import stored

CONTROL = r"\[/?INST\]|</?s>"
TURN = re.compile(r"\[INST\](.*?)\n\[/INST\](.*?)\n</s>", re.DOTALL)
KEY_BYTES = 16
# How the byte-level vocabulary splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def escaped(text: str) -> str:
    return re.sub(rf"(\\*(?:{CONTROL}))", r"\\\1", text)


def unescaped(text: str) -> str:
    return re.sub(rf"\\(\\*(?:{CONTROL}))", r"\1", text)


@lru_cache(maxsize=2)
def encoding(ranks_file: str):
    """The tokenizer of a rank file; its tokens are bytes, so decoding is exact."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order; null roles and texts are empty.

    Rows without a turn number come last; rows that repeat are turns of their own.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def with_passing(lists: DataFrame) -> DataFrame:
    """Add ``passing``: for each turn, how many conversations share it and all before it."""
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns in batch.column(1):
                key, keys = b"", []
                for turn in turns.as_py():
                    said = repr((turn["role"], turn["text"])).encode("utf-8", "surrogatepass")
                    key = hashlib.blake2b(key + said, digest_size=KEY_BYTES).digest()
                    keys.append(key)
                found.append(keys)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.list_(pa.binary()))],
                [*batch.schema.names, "keys"])

    schema = StructType([*lists.schema.fields, StructField("keys", ArrayType(BinaryType()))])
    keyed = stored(lists.mapInArrow(add_keys, schema), "chat-keys").withColumn(
        "last", F.element_at("keys", -1))
    passing = keyed.select(F.explode("keys").alias("key")).groupBy("key").count()
    # Conversations with the same last key are equal: one of them stands for all.
    histories = keyed.groupBy("last").agg(F.first("keys").alias("keys")).select(
        "last", F.posexplode("keys").alias("at", "key"))
    counts = histories.join(passing, "key").groupBy("last").agg(
        F.sort_array(F.collect_list(F.struct("at", "count"))).alias("counts"))
    return keyed.join(counts, "last").select(
        "conv_id", "turns", "keys", F.col("counts.count").alias("passing"))


def _nodes_of(turns: list[dict], keys: list[bytes], passing: list[int], ranks_file: str,
              learn_from: str) -> Iterator[tuple]:
    """(path, position, loss_from, loss_until, tokens) of each node of a conversation.

    The path holds the last key of every node so far, each key covering the
    whole history; a node's path begins with its parent's.
    """
    encode = encoding(ranks_file).encode_ordinary
    path, position, tokens, starts, ends = b"", 0, [], [], []
    for i, turn in enumerate(turns):
        tokens += encode(f"[INST]{escaped(turn['role'])}\n[/INST]")
        body = encode(escaped(turn["text"]))
        if turn["role"] == learn_from:
            starts.append(len(tokens))
            ends.append(len(tokens) + len(body))
        tokens += body + encode("\n</s>")
        if i + 1 == len(turns) or passing[i + 1] != passing[i]:
            path += keys[i]
            yield path, position, starts, ends, tokens
            position += len(tokens)
            tokens, starts, ends = [], [], []


def format_conversations(conversations: DataFrame, ranks_file: str,
                         learn_from: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """The token sequences of all prefix trees, and where each conversation ends in them.

    First table, a row per node: ``tree``, ``start`` (of its tokens in the
    tree's sequence), ``tokens``, ``position`` (id of its first token; the
    others count on), ``loss_from`` and ``loss_until`` (bounds of its stretches
    of tokens under the loss mask), ``ancestors`` (intervals ``from, until`` of the sequence).
    Second table: ``conv_id, tree, start`` of the conversation's last turn.

    Rows without a ``conv_id`` form one conversation.  An empty table gives two
    empty ones.  The turns of one conversation are held in memory together.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for i, parts in enumerate(zip(*batch.columns[1:])):
                nodes = list(_nodes_of(*[x.as_py() for x in parts], ranks_file, learn_from))
                ids += [None] * (len(nodes) - 1) + [i]
                rows += nodes
            kinds = (pa.binary(), pa.int64(), *[pa.list_(pa.int32())] * 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())),
                 pa.array([i is not None for i in ids], pa.bool_()),
                 *[pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]],
                ["conv_id", "ends", "path", "position", "loss_from", "loss_until", "tokens"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = stored(with_passing(turn_lists(conversations)).mapInArrow(
        split, f"conv_id {kind}, ends boolean, path binary, position long, loss_from array<int>, "
               "loss_until array<int>, tokens array<int>"), "chat-turns")
    nodes = stored(turns.drop("conv_id", "ends").dropDuplicates(["path"]), "chat-nodes")
    # The order and the ancestors need no tokens, only their number.
    sizes = nodes.select("path", F.substring("path", 1, KEY_BYTES).alias("tree"),
                         F.size("tokens").alias("size"))
    places = stored(with_total_before(sizes, ["tree"], ["path"], "size", "start").select(
        "path", "tree", "start", (F.col("start") + F.col("size")).alias("until")), "chat-places")
    above = F.transform(
        F.sequence(F.lit(1), (F.length("path") / KEY_BYTES).cast("int") - 1),
        lambda n: F.substring("path", F.lit(1), n * KEY_BYTES))
    ancestors = (
        places.where(F.length("path") > KEY_BYTES)
        .select(F.col("path").alias("node"), F.explode(above).alias("path"))
        .join(places.select("path", "start", "until"), "path")
        .groupBy(F.col("node").alias("path"))
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("start").alias("from"), "until"))).alias("ancestors")))
    none = F.array().cast("array<struct<from:bigint,until:bigint>>")
    placed = stored(places.join(ancestors, "path", "left").select(
        "path", "tree", "start", F.coalesce("ancestors", none).alias("ancestors")), "chat-placed")
    formatted = nodes.join(placed, "path").select(
        "tree", "start", "tokens", "position", "loss_from", "loss_until", "ancestors")
    ends = turns.where("ends").select("conv_id", "path").join(
        places.select("path", "tree", "start"), "path").select("conv_id", "tree", "start")
    return stored(formatted, "chat-formatted"), stored(ends, "chat-ends")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = [(unescaped(role), unescaped(body)) for role, body in TURN.findall(text)]
    if "".join(f"[INST]{escaped(r)}\n[/INST]{escaped(t)}\n</s>" for r, t in turns) != text:
        raise ValueError("not a formatted conversation")
    return turns


def read_conversations(formatted: DataFrame, ends: DataFrame, ranks_file: str) -> DataFrame:
    """Each conversation as a model sees it from its last turn, with digests of its texts.

    The tokens are those of the ancestor intervals and of the last turn itself.
    Conversations that end in the same node are read once.
    """
    last = ends.select("tree", "start").distinct().join(
        formatted.select("tree", "start", "ancestors"), ["tree", "start"])
    seen = F.concat(F.col("ancestors.from"), F.array("start"))
    parts = last.select("tree", F.col("start").alias("end"), F.explode(seen).alias("start"))
    whole = parts.join(formatted.drop("ancestors"), ["tree", "start"]).groupBy("tree", "end").agg(F.sort_array(
        F.collect_list(F.struct("position", "tokens", "loss_from", "loss_until"))).alias("nodes"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks_file).decode
        for batch in batches:
            rows = []
            for nodes in batch.column(2):
                nodes = nodes.as_py()
                text = decode([token for node in nodes for token in node["tokens"]])
                turns = parse_turns(text)
                learnt = "".join(unescaped(decode(node["tokens"][start:end])) for node in nodes
                                 for start, end in zip(node["loss_from"], node["loss_until"]))
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 *[pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]],
                ["tree", "start", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                 "formatted_chars"])

    texts = whole.mapInArrow(read, "tree binary, start long, n_turns long, turns_sha256 string, "
                                   "loss_chars long, loss_sha256 string, formatted_chars long")
    return ends.join(texts, ["tree", "start"]).drop("tree", "start")


def format_and_read(conversations: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Format conversations and read each back from the token sequences."""
    ranks_file = ranks_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    formatted, ends = format_conversations(conversations, ranks_file)
    return read_conversations(formatted, ends, ranks_file)
