from clicktide import cli
from clicktide.llm.__main__ import build_parser


def test_saves_corpus_query_result_to_output_dir(spark, small_tables, tmp_path):
    argv = ["document_licenses", f"--data-dir={small_tables}", f"--save={tmp_path}/out"]
    cli.execute(build_parser().parse_args(argv))
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "doc_id",
        "licenses",
        "terms",
    ]
