"""Every stage makes its decisions take effect and leaves the other documents alone."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, documents, prose


def folder_with(spark, path, rows, labels, items):
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages(spark, tmp_path):
    # Insults, benchmark items and copies are made up for the test.
    rows = [(i, f"{prose(i)}\nShare this page\n{prose(i + 5000)}", f"s{i % 3}") for i in range(300)]
    toxic = {i for i in range(300) if i % 5 == 0}
    rows = [(i, t + "\nyou dreadful worthless nonsense" * (i in toxic), s) for i, t, s in rows]
    rows += [(1000 + i, rows[i][1] + " end", rows[i][2]) for i in range(1, 30) if i not in toxic]
    rows += [(2000, prose(1) + " " + prose(9999, 20) + " " + prose(2)), *[r for r in ODD if r[0] not in (5, 7, 8)]]
    labels = [(i, 1, int(i in toxic)) for i in range(200)]
    folder = folder_with(spark, tmp_path, rows, labels, [(1, prose(9999, 20))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # columns that the operators also use must come through unchanged
    extra = ["label", "of", "row", "key", "shared", "toxicity", "n_hit", "n_lines", "times", "_doc"]
    docs = docs.select("*", *[F.concat(F.lit(name), F.xxhash64("doc_id").cast("string")).alias(name) for name in extra])
    added = {r.doc_id: [r[x] for x in extra] for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[: len(docs.columns)] == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        assert all([r[x] for x in extra] == added[r.doc_id] for r in kept[name])
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    everyone = {r[0] for r in rows}
    assert everyone - ids["toxicity"] == toxic
    assert ids["line_dedup"] == ids["toxicity"]
    assert not any("Share this page" in (r.text or "") for r in kept["line_dedup"])
    assert ids["line_dedup"] - ids["near_duplicates"] == {r[0] for r in rows if r[0] and 1000 < r[0] < 2000}
    assert ids["near_duplicates"] - ids["decontamination"] == {2000}
    assert {r.repeats for r in kept["mixing"]} <= {1, 2} and ids["mixing"] <= ids["decontamination"]


def test_different_texts_under_one_id_are_judged_separately(spark):
    rows = [(3, prose(3)), (5, prose(3) + " end"), (5, prose(5)), (5, prose(6)), (5, prose(6)), (7, prose(6)), (8, None), (8, None)]
    kept = corpus_pipeline.remove_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(3, prose(3)), (5, prose(5)), (5, prose(6)), (8, "")])


def test_empty_tables(spark, tmp_path):
    folder = folder_with(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
