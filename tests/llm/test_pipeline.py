import os

from corpus_pipeline import STAGES, run

from framesift.llm.byte_bpe import codec


def test_stages_keep_clean_documents_and_columns(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    for _, stage in STAGES[:-1]:
        after = stage(spark, before, folder).checkpoint()
        assert after.schema.names == docs.columns and 0.7 * before.count() <= after.count() <= before.count()
        before = after
    result = run(spark, folder)
    assert result.columns == ["doc_id", "token_ids"] and result.count() == before.count()
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as file:
        decode = codec(file.read()).decode
    texts = {r.doc_id: r.text for r in before.collect()}
    assert all(decode(r.token_ids).decode() == texts[r.doc_id] for r in result.collect())


def test_odd_rows_pass_through_all_stages(spark):
    assert run(spark, f"{os.environ['TEST_DATA_DIR']}/odd").count() > 500
