"""Tokenizer alignment against a plain search for common token ends."""

from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxilens.llm import alignment as module
from taxilens.llm.alignment import align_tokenizers
from taxilens.llm.tokens import byte_level_encoder, piece_encoder, tokenizer_file
from tests.llm.rows import prose

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    "A quick word.", "", None, "  two  blanks \n", "a\nb.\n\n c\n\n\nd \n e\t\nf\u3000g \u3000 h", "\n", "a▁b", "<|endoftext|> <s>x", "中文 🙂 é\x00", "a" * 3000, "x" + "a" * 777,
    prose(1), prose(2, 500), prose(1), "A quick word.",
]


def plain(texts):
    """Groups and counts of every text, token by token."""
    first, second = (tokenizer_file(f) for f in FILES)
    a_model, b_model = Tokenizer.from_str(first.decode()), SentencePieceProcessor(model_proto=second)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = byte_level_encoder(first)[1], piece_encoder(second)[1]
    found, holders = [], Counter()
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            a, b = [], []
        groups, i, j, x, y, done = [], 0, 0, 0, 0, (0, 0)
        while i < len(a):
            x, i = x + len(a_bytes[a[i]]), i + 1
            while y < x:
                y, j = y + len(b_bytes[b[j]]), j + 1
            if x == y:
                groups.append((a[done[0] : i], b[done[1] : j]))
                done = i, j
        links = Counter()
        for left, right in groups:
            for p, n in Counter(left).items():
                for q, m in Counter(right).items():
                    links[p, q] += n * m
        holders.update(links.keys())
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (p, _), n in holders.items():
        best[p] = max(best[p], n)
    for n_a, n_b, groups, links in found:
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        yield (
            n_a, n_b, len(groups), sum(links.values()), text,
            sum(n for k, n in links.items() if holders[k] == best[k[0]]), sum(n * holders[k] for k, n in links.items()),
        )


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 2000)
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, block int, groups string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *map(tokenizer_file, FILES)).collect()}
    assert [got[i] for i in range(len(TEXTS))] == list(plain(TEXTS))


def test_ids_of_any_kind_and_empty_table(spark):
    files = [tokenizer_file(f) for f in FILES]
    docs = spark.createDataFrame([("p", "one two"), (None, "one"), ("p", "one two")], "doc_id string, text string")
    rows = align_tokenizers(docs, *files).collect()
    assert sorted((r.doc_id or "", r.n_groups, r.count_sum) for r in rows) == [("", 1, 3), ("p", 2, 5), ("p", 2, 5)]
    assert align_tokenizers(docs.limit(0), *files).count() == 0
