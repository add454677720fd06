import corpus_pipeline
from corpus_rows import documents, sentence
from datasets import data_dir
from pyspark.sql import Row
from pyspark.sql import functions as F

from kiln.llm.language import fit_profiles
from kiln.llm.queries import read
from kiln.sinks.store import stored


def test_stages_keep_one_of_each_group_and_the_columns(spark):
    docs, counts = documents(spark), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] < documents(spark).count()
    packed = corpus_pipeline.packed(spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}


def test_an_empty_table_gives_an_empty_result(spark, scratch):
    documents(spark, {}).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_a_kept_row_is_not_lost_to_a_dropped_one_with_its_id(spark):
    docs = documents(spark, {1: "same", 2: "same", 3: "other"}).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(2, "new"), (None, "lone")], docs.schema))
    left = corpus_pipeline.exact_copies(spark, docs, "").collect()
    assert {(1, "same"), (3, "other"), (2, "new"), (None, "lone")} <= {tuple(r) for r in left}


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark):
    near = sentence(7, 200)
    rows = [(1, "same"), (1, "same"), (None, "same"), (None, "lone"), (None, "lone"), (2, near), (2, f"{near} more"), (None, f"{near} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.exact_copies(spark, docs, "")
    assert sorted(map(str, left.collect())) == sorted(str(Row(doc_id=i, text=t)) for i, t in [rows[0], rows[3], *rows[5:]])
    left = corpus_pipeline.near_copies(spark, docs, "").collect()
    assert [(r["doc_id"], r["text"]) for r in left if r["text"] == "same"] == [(1, "same")]
    assert sum(r["text"] == "lone" for r in left) == 1 and [r["doc_id"] for r in left if r["text"].startswith(near)] == [2]


def test_texts_in_an_unlearned_language_go_and_clean_ones_stay(spark):
    docs = read(spark, data_dir("sf0.01"), "documents").select("doc_id", "text", "lang")
    foreign = ["Привет, это русский текст о погоде и новостях", "今天天气很好，我们去公园散步", "To jest polski tekst o pogodzie i wiadomościach z naszego miasta"]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], docs.schema)
    left = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs.union(more), "").collect()}
    assert left == {r["doc_id"] for r in docs.where("text rlike '[a-zA-Z]'").collect()}


def test_documents_stay_where_no_language_is_known(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == docs.count()


def test_every_labelled_document_teaches_its_language(spark):
    """Made-up words in alphabets that one document each is labelled with."""
    alphabets = (0x3B1, 0x430, 0x561, 0x5D0, 0x628, 0x905, 0xE01, 0x10D0, 0x1200, 0x3042, 0x30A2, 0xAC00)
    rows = [(i, f"language-{i}", " ".join(chr(first + k % 7) * 3 for k in range(20))) for i, first in enumerate(alphabets)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert {tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(rows)


def test_a_language_whose_texts_have_no_letters_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "a", "12 34"), (2, "b", "some words")], "doc_id long, lang string, text string").coalesce(1)
    assert set(fit_profiles(docs, None)) == {"b"}
