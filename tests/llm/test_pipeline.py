"""The whole pipeline on rows made up for the test, with odd rows and names of columns that operators use inside."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, kept boolean, keep_id string, group_size int, copies string, "
    "_id string, _source string, _copy string, _found string, _n string, _row string, _open string, _best string, doc string"
)
WORDS = {
    "en": "the of and to in river stone cloud paper light green seven market bridge window".split(),
    "fr": "le la et des dans fleuve pierre nuage papier lumière vert sept marché pont fenêtre".split(),
}


def made_up(seed: int) -> tuple[str, str]:
    draw = random.Random(seed)
    lang = draw.choice(["en", "fr"])
    return " ".join(draw.choice(WORDS[lang]) + str(draw.randrange(3) or "") for _ in range(80)), lang


def test_pipeline_keeps_columns_and_clean_rows(spark, tmp_path):
    rest = (True, "a", 1, *"bcdefghijkl"[:11])
    rest = rest[: len(SCHEMA.split(", ")) - 4]
    rows = [(i, *made_up(i), f"s{i % 3}") for i in range(300)]
    rows += [(1000 + i, rows[i][1], rows[i][2], "s1") for i in range(20)]  # exact copies
    rows += [(2000 + i, rows[i][1] + " more", rows[i][2], "s1") for i in range(20, 40)]  # near copies
    rows += [(3000, None, None, None), (3001, "", "en", "s1"), (None, *made_up(9000), "s2"), (5, *made_up(9001), "s2"), rows[7]]
    docs = spark.createDataFrame([(*row, *rest) for row in rows], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == before.schema.simpleString()
        assert docs.select(*SCHEMA.replace(",", "").split()[8::2]).distinct().count() == 1
    result = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in result.select("doc_id").distinct().collect()}
    assert not kept & {*range(1000, 1020), *range(2020, 2040), 3000, 3001}
    assert result.where("n_tokens = 0").count() == 0

    nothing = tmp_path / "none"
    spark.createDataFrame([], SCHEMA).write.parquet(str(nothing / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(nothing)).count() == 0
