import pytest

from scoped_retrieval.__main__ import main
from scoped_retrieval.embedders.hashing import hashing_embedder
from scoped_retrieval.settings import Settings
from scoped_retrieval.workspace import Workspace


def short_embedder(_):
    return hashing_embedder(16)


def test_runs_job_with_settings_file_and_embedder(spark, awkward_dir, tmp_path):
    settings_file = tmp_path / "settings.toml"
    output = str(tmp_path / "result")
    settings_file.write_text(f'root = "{tmp_path}"\nindex_name = "wiki"\n')
    options = [
        "--settings",
        str(settings_file),
        "--embedder",
        f"{__name__}:short_embedder",
    ]
    main(["index_create", awkward_dir, *options, "--output", output])
    index = Workspace(spark, Settings(str(tmp_path), index_name="wiki")).index(
        hashing_embedder(16)
    )
    assert index.describe().rows == spark.read.parquet(output).count() > 0


def test_set_option_passes_extra_job_arguments(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "acl_filter",
            awkward_dir,
            "--set",
            'audiences.mine = ["user_b"]',
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).select("audience").distinct().collect() == [
        ("mine",)
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing", "."],
        ["embed_with_model", "."],
        ["acl_filter", ".", "--embedder", "x"],
        ["acl_filter", ".", "--set", "colour = 1"],
    ],
)
def test_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
