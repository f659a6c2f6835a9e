from corpus_pipeline import STAGES
from phrasestats.session import stage_table


def run_stages(spark, docs, folder):
    tables = [docs]
    for i, (_, stage) in enumerate(STAGES):
        tables.append(stage_table(stage(spark, tables[-1], folder), f"test-stage-{i}"))
        if i < len(STAGES) - 1:
            assert tables[-1].columns == docs.columns
    return tables


def test_every_stage_works_on_what_is_left(spark, documents, data_root):
    tables = run_stages(spark, documents, f"{data_root}/odd")
    ids = [{r.doc_id for r in t.select("doc_id").collect()} for t in tables]
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    assert len(ids[0]) > len(ids[2]) > len(ids[4]) == len(ids[5]) > len(ids[0]) / 2
    assert tables[2].count() == tables[2].select("text").distinct().count()


def test_odd_and_no_documents(spark, odd_docs, no_docs, data_root):
    run_stages(spark, odd_docs, f"{data_root}/odd")
    assert run_stages(spark, no_docs, f"{data_root}/odd")[-1].count() == 0
