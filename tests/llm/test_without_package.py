"""Executors that lack this package: all code and models reach them with the tasks."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

JOB = """
    import sys
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    # Only this process finds the package, not the workers it starts.
    sys.path.insert(0, sys.argv[1])
    from pitchweave.llm import queries
    from pitchweave.plans import effects, streams
    def importable(_):
        import importlib.util
        return [importlib.util.find_spec("pitchweave") is not None]
    assert spark.sparkContext.parallelize([1], 1).mapPartitions(importable).collect() == [False]
    for job in (queries.language_model_scores, queries.classified_documents, queries.packed_sequences, queries.document_quality,
                queries.aligned_tokens, queries.document_collocations, queries.documents_without_common_lines,
                effects.out_rate_intervals, effects.gapped_token_patterns, streams.live_foul_battle_alerts):
        job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
        print("done", job.__name__)
"""


def test_jobs_run_on_executors_without_the_package(data_root, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = tmp_path / "job.py"
    script.write_text(textwrap.dedent(JOB))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script), root, f"{data_root}/sf0.001"], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600, check=False
    )
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.count("done") == 10
