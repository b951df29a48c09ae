"""Packing: a round trip through the sequences, gapless places, and few sequences."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilens.llm.packing import pack_pieces, packing_plan, sequences, token_pieces
from taxilens.llm.tokens import tokenizer_file

FILE = "word_bpe_49k.json"
TEXTS = [
    "A quick word.", "", None, "   ", "don't  stop\n\nnow", "É́tude, niño's 12345 <|endoftext|> x", "中文 字符\x1c!",
    "word " * 5000, "A quick word.",
]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> int:
    """How many sequences the plain method needs."""
    rooms: list[int] = []
    for size in sorted(lengths.tolist(), reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits)[1]] -= size
        else:
            rooms.append(capacity - size)
    return len(rooms)


def placed(plan: pd.DataFrame, size: int, count: int) -> pd.DataFrame:
    """Sequence and offset of each piece of one length, read from the plan one by one."""
    rows = plan[plan["length"] == size].to_dict("records")
    found = []
    for number in range(count):
        row = [r for r in rows if r["number"] <= number][-1]
        later = number - row["number"]
        found.append((row["sequence"] + later // row["each"], row["offset"] + later % row["each"] * size, size))
    return pd.DataFrame(found, columns=["sequence", "offset", "length"])


def assert_gapless(places: pd.DataFrame, capacity: int) -> None:
    places = places.sort_values(["sequence", "offset"])
    before = places.groupby("sequence")["length"].cumsum() - places["length"]
    assert (before == places["offset"]).all()
    assert places.groupby("sequence")["length"].sum().max() <= capacity


@pytest.mark.parametrize("case", ["even", "skewed", "one length", "middle", "single"])
def test_plan_is_gapless_and_close_to_best_fit(case):
    draw = np.random.default_rng(3)
    lengths = {
        "even": draw.integers(1, 201, 800),
        "skewed": np.minimum(draw.lognormal(3.5, 1, 800).astype(int) + 1, 200),
        "one length": np.full(301, 70),
        "middle": draw.integers(50, 110, 800),
        "single": np.array([200]),
    }[case]
    sizes, counts = np.unique(lengths, return_counts=True)
    plan = packing_plan(sizes, counts, 200)
    places = pd.concat([placed(plan, s, n) for s, n in zip(sizes.tolist(), counts.tolist())])
    assert_gapless(places, 200)
    assert places["sequence"].nunique() <= best_fit_decreasing(lengths, 200) * 1.02 + 1


def test_sequences_hold_every_document(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    pieces = token_pieces(docs.repartition(3), tokenizer_file(FILE), capacity=64, end=0)
    result = pack_pieces(pieces.withColumn("row", F.lit(1)).withColumn("number", F.lit("x")), capacity=64)
    rows = result.toPandas()
    assert set(rows["row"]) == {1} and set(rows["number"]) == {"x"}
    assert_gapless(rows.rename(columns={"sequence_id": "sequence"}), 64)

    whole = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in sequences(result).collect()}
    plain = Tokenizer.from_str(tokenizer_file(FILE).decode())
    plain.encode_special_tokens = True
    for i, text in enumerate(TEXTS):
        mine = rows[rows["doc_id"] == i].sort_values("piece")
        assert mine["start"].tolist() == [64 * k for k in range(len(mine))]
        parts = [whole[r.sequence_id][r.offset : r.offset + r.length] for r in mine.itertuples()]
        assert np.concatenate(parts).tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]


def test_empty_table_and_wrong_lengths(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert pack_pieces(token_pieces(docs, tokenizer_file(FILE))).count() == 0
    with pytest.raises(ValueError, match="length 65"):
        pack_pieces(spark.createDataFrame([(65,)], "length int"), capacity=64)
