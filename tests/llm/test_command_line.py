from regulars.llm import jobs
from regulars.llm.__main__ import main
from regulars.sources.outputs import Output


def test_job_writes_output_files_and_result_table(spark, corpus_dir, tmp_path):
    main(f"token_shards --data {corpus_dir} --output {tmp_path}".split())
    result = Output(spark, f"{tmp_path}/results/token_shards").load_table()
    assert result.count() == jobs.read(spark, corpus_dir, "documents").count()
    assert list(tmp_path.glob("token_shards/v000001/*.tokens"))
