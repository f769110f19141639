import random

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tillroll.sources.tables import Table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 200, lang), lang, f"src{n % 5}")
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    dirty_rows = [
        (100, None),
        (101, "12 34 ..."),
        (102, clean_rows[0][1].upper()),
        (103, mutate_text(rng, clean_rows[3][1], 1)),
        # Dummy password, not a real credential.
        (104, f"{generate_text(rng, 3000)} password=made-up-1"),
        (None, generate_text(rng, 50)),
        clean_rows[5],
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + dirty_rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        Table(spark, f"{tmp_path}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert [df.count() for df in stage_dfs] == [65, 63, 62, 62]
    final_docs = {row.doc_id: row for row in stage_dfs[-1].collect()}
    assert (
        set(final_docs)
        == {*range(1, 60), 102, 104, None}
        == {row.doc_id for row in packed}
    )
    assert final_docs[104].text.endswith(" [SECRET]") and final_docs[
        104
    ].n_chars == len(final_docs[104].text)
    assert all(final_docs[doc_id].text == text for doc_id, text, _, _ in clean_rows[1:])
    assert sum(row.n_tokens for row in packed) == sum(
        len(row.text.split()) + 1 for row in final_docs.values()
    )


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
