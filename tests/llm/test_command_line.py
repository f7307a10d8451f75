import pytest
from pyspark.errors import AnalysisException

from scoped_retrieval.llm.__main__ import main
from tests.llm.support import documents, reference_token_ids, prose


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, [prose(0), None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = [
        "count_document_tokens",
        str(tmp_path),
        "--output",
        str(tmp_path / "counts"),
    ]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    counts_df = spark.read.parquet(args[-1]).select("doc_id", "n_tokens")
    assert sorted(counts_df.collect()) == [
        (0, len(reference_token_ids(prose(0)))),
        (1, 0),
    ]


def test_unknown_job_exits_and_lists_valid_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["nothing", "."])
    assert "pack_documents" in capsys.readouterr().err
