"""The corpus pipeline on a few made-up documents, and on odd ones."""

import os
import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages(spark, tmp_path):
    draw = random.Random(1)

    def prose(n: int = 120) -> str:
        return " ".join("".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9))) for _ in range(n)) + "."

    good = [(i, prose(), "en", f"s{i % 3 * (i % 5 > 2)}") for i in range(60)]
    near = [(100 + i, good[i][1].replace(".", "!"), "en", "s0") for i in range(10)]
    poor = [(200 + i, "$$$ ".join(prose().split(" ")).upper(), "en", "s1") for i in range(30)]
    repeated = [(300 + i, "buy now " * 60, "en", "s1") for i in range(5)]
    odd = [(400, None, None, None), (401, "", "en", None)]
    rows = [(*r, len(r[1] or "")) for r in good + near + poor + repeated + odd]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(r[0], int(r[0] < 200)) for r in good[::2] + poor[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "sequence_packing":
            assert docs.columns == before.columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})

    def ids(rows: list) -> set:
        return {r[0] for r in rows}

    assert left[0] == ids(good + near + poor)
    assert left[1] == ids(good + near)
    assert left[2] == left[3] == left[4] == ids(good)
    packed = run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").isEmpty()
    assert {r.doc_id for r in packed.collect()} == ids(good)


def test_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
        docs = stage(spark, docs, odd_dir)
    assert docs.count() > 0
