"""Alignment of two tokenizers over a corpus, such as to carry embeddings or losses across.

Both tokenizers cut the same bytes. Wherever both end a token, a group ends; all tokens of
a group that the two tokenizers see there are linked. Two vocabulary entries that are linked
in many documents stand for the same text.

Both tokenizers end a token before the blank after a word, so the words of a text are aligned
one by one, and each distinct word once. This works on Arrow tables: flattened token lists
with the word of each token, running totals of the tokens' bytes within it, a hash join
on word and end, and grouped counts of links for blocks of documents. Spark adds up the counts of all blocks and sends
each block those of its own links, so nothing has to hold the links of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.common import stored
from taxilens.llm.tokens import Chunks, by_size, byte_level_encoder, flat_ranges, piece_encoder, sums

# Bytes of text of a block, which is always made of whole documents.
BLOCK = 1 << 20
# In a group with more links than this, equal tokens are counted first.
LARGE = 10_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def token_table(ids: np.ndarray, sizes: np.ndarray, widths: pa.Array) -> pa.Table:
    """One row per token: its document ``doc``, ``end`` in bytes there, number ``at`` and ``id``."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
    doc, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
    total = pc.cumulative_sum(widths.take(flat))
    before = pa.array(np.concatenate([[0], total.to_numpy()])[starts[:-1]])
    return pa.table({"doc": doc, "end": pc.subtract(total, before.take(doc)), "at": np.arange(len(ids)), "id": flat})


def group_numbers(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token: groups end where tokens of both tables end."""
    keys = ["doc", "end"]
    ends = a.drop(["id"]).join(b.drop(["id"]), keys, join_type="inner", right_suffix="_b", use_threads=False)
    found = []
    for table, at in ((a, "at"), (b, "at_b")):
        last = np.zeros(len(table), dtype=np.int64)
        last[ends[at].to_numpy()] = 1
        found.append(np.cumsum(last) - last)
    return found[0], found[1]


def _tokens_of(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and count of the tokens by group; those of ``large`` groups once each."""
    counted = large[group]
    if not counted.any():
        return group, ids, np.ones(len(ids), dtype=np.int64)
    many = pa.table({"group": group[counted], "id": ids[counted]}).group_by(["group", "id"], use_threads=False)
    many = many.aggregate([([], "count_all")])
    group = np.concatenate([group[~counted], many["group"].to_numpy()])
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([ids[~counted], many["id"].to_numpy()])
    times = np.concatenate([np.ones((~counted).sum(), dtype=np.int64), many["count_all"].to_numpy()])
    return group[order], ids[order], times[order]


def links_of(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, doc: np.ndarray) -> pa.Table:
    """How often each pair of ids is linked in each document: ``doc``, ``pair`` and ``times``.

    ``in_a`` and ``in_b`` are the groups of the tokens ``a`` and ``b``, ``doc`` the document of
    each group. A pair is the id of ``a`` times 2^32 plus the id of ``b``.
    """
    large = np.bincount(in_a, minlength=len(doc)) * np.bincount(in_b, minlength=len(doc)) > LARGE
    in_a, a, times_a = _tokens_of(in_a, a, large)
    in_b, b, times_b = _tokens_of(in_b, b, large)
    partners = np.bincount(in_b, minlength=len(doc))
    start = np.cumsum(partners) - partners
    each = partners[in_a]
    other = flat_ranges(start[in_a], each)
    links = pa.table(
        {
            "doc": np.repeat(doc[in_a], each),
            "pair": np.repeat(a.astype(np.int64) << 32, each) + b[other],
            "times": np.repeat(times_a, each) * times_b[other],
        }
    )
    return links.group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by("doc")


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    """``values``, in order of their ``owner``, as one list for each of ``n`` owners."""
    ends = np.cumsum(np.bincount(owner, minlength=n))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def _same_bytes(ids: np.ndarray, sizes: np.ndarray, pieces: pa.Array, texts: list[str]) -> np.ndarray:
    """Whether the tokens of each text spell it."""
    ends = np.cumsum(sums(pc.binary_length(pieces).to_numpy()[ids], sizes)).tolist()
    spelled = memoryview(pieces.take(pa.array(ids)).buffers()[2] or b"").cast("B")
    return np.array([spelled[i:j] == text.encode() for i, j, text in zip([0, *ends], ends, texts)], dtype=bool)


class Aligner:
    """Aligns each distinct chunk of the texts once.

    A chunk starts with the blank or line break after a word. Both tokenizers always end a
    token there, so the groups of a text are those of its chunks.
    """

    split = re.compile(r"[ \n]\s*\S*(?:(?![ \n])\s+\S*)*").findall

    def __init__(self, first: bytes, second: bytes):
        self._encoders, pieces = zip(byte_level_encoder(first), piece_encoder(second))
        self._pieces = [pa.array(x, pa.large_binary()) for x in pieces]
        self._widths = [pc.binary_length(x) for x in self._pieces]
        self._forget()

    def _forget(self) -> None:
        self._chunks = Chunks(self.split)
        self.groups: list[str] = []
        # tokens of both, groups and links of each chunk; whether its tokens spell it
        self._counts = np.zeros((5, 0), dtype=np.int64)
        self._pairs = self._times = self._sizes = np.zeros(0, dtype=np.int64)

    def _learn(self, new: list[str]) -> None:
        found = [encode(new) for encode in self._encoders]
        good = np.logical_and(*(_same_bytes(*x, p, new) for x, p in zip(found, self._pieces)))
        (a, n_a), (b, n_b) = ((ids[np.repeat(good, n)], n * good) for ids, n in found)
        tables = token_table(a, n_a, self._widths[0]), token_table(b, n_b, self._widths[1])
        in_a, in_b = group_numbers(*tables)
        chunk = np.zeros(int(in_a[-1]) + 1 if len(in_a) else 0, dtype=np.int64)
        chunk[in_a] = tables[0]["doc"].to_numpy()
        sides = [
            pc.binary_join(_lists(pc.cast(pa.array(ids), pa.string()), group, len(chunk)), ",")
            for ids, group in ((a, in_a), (b, in_b))
        ]
        texts = _lists(pc.binary_join_element_wise(*sides, "|"), chunk, len(new))
        self.groups += pc.binary_join(texts, ";").to_pylist()
        links = links_of(a, b, in_a, in_b, chunk)
        sizes, times = np.bincount(links["doc"].to_numpy(), minlength=len(new)), links["times_sum"].to_numpy()
        counts = [n_a, n_b, np.bincount(chunk, minlength=len(new)), sums(times, sizes), good]
        self._counts = np.concatenate([self._counts, counts], axis=1)
        self._pairs = np.concatenate([self._pairs, links["pair"].to_numpy()])
        self._times = np.concatenate([self._times, times])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], pa.Table]:
        """Counts and groups of each text, and its links as ``links_of`` returns them."""
        if self._chunks.full():
            self._forget()
        numbers, sizes, new = self._chunks.numbers(texts)
        if new:
            self._learn(new)
        *counts, good = (sums(row[numbers], sizes) for row in self._counts)
        good = good == sizes
        ends = np.cumsum(sizes).tolist()
        names = numbers.tolist()
        groups = [
            ";".join(map(self.groups.__getitem__, names[i:j])) if fine else ""
            for i, j, fine in zip([0, *ends], ends, good.tolist())
        ]
        used = np.repeat(good, sizes)
        held = pa.table({"doc": np.repeat(np.arange(len(texts)), sizes)[used], "chunk": numbers[used]})
        held = held.group_by(["doc", "chunk"], use_threads=False).aggregate([([], "count_all")])
        doc, chunk, often = (column.to_numpy() for column in held.columns)
        each = self._sizes[chunk]
        at = flat_ranges(self._starts[chunk], each)
        links = pa.table(
            {"doc": np.repeat(doc, each), "pair": self._pairs[at], "times": self._times[at] * np.repeat(often, each)}
        )
        links = links.group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")])
        return np.array(counts) * good, groups, links.sort_by("doc")


def _aligned(first: bytes, second: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(first, second), TaskContext.get().partitionId() << 32
        rows = (row for batch in batches for row in zip(batch["doc_id"], batch["text"]))
        for number, block in enumerate(by_size(rows, BLOCK, lambda row: row[1].as_buffer().size if row[1].is_valid else 0)):
            texts = (text.as_py() for _, text in block)
            counts, groups, links = aligner([f" {text}" if text else "" for text in texts])
            pairs = links.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            local = pc.index_in(_one_array(links["pair"]), _one_array(pairs["pair"]))
            owner = links["doc"].to_numpy()
            documents = pa.table(
                {
                    "doc_id": pa.array([i.as_py() for i, _ in block], block[0][0].type),
                    **dict(zip(COUNTS, counts)),
                    "groups": groups,
                    "links": _lists(local, owner, len(block)),
                    "times": _lists(_one_array(links["times_sum"]), owner, len(block)),
                    "pairs": pa.nulls(len(block), pa.list_(pa.int64())),
                    "holders": pa.nulls(len(block), pa.list_(pa.int64())),
                }
            )
            all_pairs = np.zeros(len(pairs), dtype=np.int64)
            shared = {
                name: _lists(_one_array(pairs[column]), all_pairs, 1)
                for name, column in (("pairs", "pair"), ("holders", "count_all"))
            }
            both = pa.concat_tables([documents, pa.table(shared)], promote_options="default")
            both = both.add_column(0, "block", pa.array(np.full(len(both), task + number)))
            yield from both.combine_chunks().to_batches()

    return align


def _counted(documents: pa.Table, links: pa.Table) -> pa.Table:
    """Documents of a block with ``n_best`` and ``count_sum``, given the counts of its links."""
    count, best = np.zeros((2, len(links)), dtype=np.int64)
    count[links["number"].to_numpy()] = links["count"].to_numpy()
    best[links["number"].to_numpy()] = links["best"].to_numpy()
    own, times = (documents[c].combine_chunks() for c in ("links", "times"))
    ends = np.cumsum(pc.list_value_length(own).to_numpy())
    own, times = pc.list_flatten(own).to_numpy(), pc.list_flatten(times).to_numpy()
    result = documents.drop(["block", "links", "times"])
    for name, values in (("n_best", best), ("count_sum", count)):
        total = np.concatenate([[0], np.cumsum(values[own] * times)])
        result = result.append_column(name, pa.array(np.diff(total[ends], prepend=0)))
    return result


def align_tokenizers(
    docs: DataFrame,
    first: bytes,
    second: bytes,
    doc_id: str = "doc_id",
    text: str = "text",
    groups: Column | None = None,
) -> DataFrame:
    """The alignment of two tokenizers in every document, and how well the corpus supports it.

    ``first`` is the content of a byte-level tokenizer's file, ``second`` that of a
    SentencePiece model. Both see the text with a blank before it. Returns ``doc_id`` and

    - ``n_a``, ``n_b``: tokens of the first and the second tokenizer
    - ``n_groups``, ``n_links``: groups, and pairs of tokens within one
    - ``groups``: the ids as text, ``a1,a2|b1;a3|b2,b3``; or what the column ``groups`` makes of it
    - ``count_sum``: for each link, in how many documents its ids are linked, added up
    - ``n_best``: links whose first id is linked with no other id in more documents

    Null and empty texts, and those that the tokens of either tokenizer don't spell, have no
    tokens and an empty ``groups``. Rows with a repeated or null id are documents of their own.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = keyed.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = (
        f"block long, doc_id {kind}, {counts}, groups string, links array<int>, times array<long>, "
        "pairs array<long>, holders array<long>"
    )
    blocks = keyed.mapInArrow(_aligned(first, second), schema)
    if groups is not None:
        blocks = blocks.withColumn("groups", groups)
    blocks = stored(blocks, "alignments")

    pairs = blocks.where(F.col("pairs").isNotNull()).select(
        "block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("number", "link")
    )
    pairs = pairs.select("block", "number", F.col("link.pairs").alias("pair"), F.col("link.holders").alias("holders"))
    totals = pairs.groupBy("pair").agg(F.sum("holders").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = stored(totals.withColumn("best", (F.col("count") == highest).cast("long")), "link-counts")
    known = pairs.join(totals, "pair").select(F.col("block").alias("of"), "number", "count", "best")

    documents = blocks.where(F.col("pairs").isNull()).drop("pairs", "holders")
    kinds = {field.name: field.dataType.simpleString() for field in documents.schema}
    result = ", ".join(f"{c} {kinds[c]}" for c in ["doc_id", *COUNTS, "groups"]) + ", n_best long, count_sum long"
    return documents.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(_counted, result)
