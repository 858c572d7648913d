"""Check that results are unchanged when lost shuffle output is recomputed.

Losing an executor also loses its shuffle files. To simulate this, each materialized step runs all
of its shuffles, then unregisters every other map output before continuing. Its result therefore
combines output from the first attempts of some tasks and the retries of others.
"""

import pytest
from pyspark.sql import DataFrame

from stationqc.llm import batches, queries
from stationqc.sources.scratch import materialize
from tests.builders import collect_sorted


class FaultInjectingMaterializer:
    """Test double for `materialize` that drops shuffle map outputs and counts them."""

    def __init__(self, spark):
        self._spark = spark
        self._context = spark.sparkContext._jsc.sc()
        self.lost = 0

    def __call__(self, df, **options):
        first_shuffle_id = self._context.newShuffleId()
        shuffled_rdd = df._jdf.queryExecution().toRdd()
        for shuffle_id in range(first_shuffle_id, self._context.newShuffleId()):
            self._lose_half(shuffle_id)
        session = self._spark._jsparkSession
        jdf = session.internalCreateDataFrame(shuffled_rdd, df._jdf.schema(), False)
        return materialize(DataFrame(jdf, self._spark), **options)

    def _lose_half(self, shuffle_id):
        tracker = self._context.env().mapOutputTracker()
        block_manager_id = self._context.env().blockManager().shuffleServerId()
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            outputs_before = tracker.getNumAvailableOutputs(shuffle_id)
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
            self.lost += outputs_before - tracker.getNumAvailableOutputs(shuffle_id)


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_copy_groups,
        queries.near_copy_groups,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.nearest_embeddings,
        queries.chat_examples,
    ],
)
def test_lost_shuffle_files_do_not_change_results(spark, data_dir, monkeypatch, job):
    expected = collect_sorted(job(spark, data_dir))
    materializer = FaultInjectingMaterializer(spark)
    original_read = queries.read_corpus_table
    monkeypatch.setattr(batches, "materialize", materializer)
    monkeypatch.setattr(
        queries, "read_corpus_table", lambda *args: original_read(*args).repartition(3)
    )
    assert collect_sorted(materializer(job(spark, data_dir))) == expected
    assert materializer.lost > 0
