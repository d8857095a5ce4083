"""Connected components."""

import numpy as np
import pandas as pd

from fieldlab.llm.components import connected_components


def test_edges_that_differ_each_time_they_are_computed(spark):
    def either_way(batches):
        for batch in batches:
            turned = np.random.default_rng().random(len(batch)) < 0.5
            yield pd.DataFrame({"a": batch["id"] + turned, "b": batch["id"] + ~turned})

    chain = spark.range(40).where("id != 19").mapInPandas(either_way, "a long, b long")
    found = {r.vertex: r.component for r in connected_components(chain).collect()}
    assert found == {v: 0 if v < 20 else 20 for v in range(41)}
