"""DuckDB SQL for the expected output of the ``streams`` queries once all input is processed."""

from wagecraft.plans.networks_sql import with_network_output
from wagecraft.plans.postings_sql import (
    IS_USABLE,
    LOOKUP_JOINS,
    MODEL_FEATURES,
    POSTING_COLUMNS,
    WITH_FEATURES,
    expand_template,
)

CLEAN_POSTINGS = (
    f"SELECT DISTINCT {POSTING_COLUMNS} FROM test_features WHERE {IS_USABLE}"
)

STREAMING_PREDICTIONS = f"""
{WITH_FEATURES},
arrived AS (
    SELECT row_ord, job_id, {expand_template("coalesce(t.@, means.@) AS @", MODEL_FEATURES)}
    FROM (SELECT * FROM test_features {LOOKUP_JOINS} WHERE {IS_USABLE}) t,
        (SELECT {expand_template("avg(@) AS @", MODEL_FEATURES)} FROM training) means
)
SELECT row_ord, job_id, output AS salary FROM ({with_network_output("arrived")})
"""
