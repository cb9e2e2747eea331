"""DuckDB SQL for the predictions and errors of the stored neural network."""

from wagecraft.plans.postings_sql import MODEL_FEATURES, WITH_FEATURES, expand_template

_NEURON_OUTPUT = "bias::DOUBLE + list_dot_product(weights::DOUBLE[], inputs)"


def with_network_output(table: str) -> str:
    """Return SQL that adds the network's ``output`` to ``table``, null if any feature is null."""
    activations_sql = f"""
    SELECT DISTINCT row_ord, [{expand_template("@", MODEL_FEATURES)}] AS inputs
    FROM {table} WHERE {expand_template("@ IS NOT NULL", MODEL_FEATURES, " AND ")}
    """
    for layer_no in (1, 2):
        activations_sql = f"""
        SELECT row_ord, list(greatest(0, {_NEURON_OUTPUT}) ORDER BY unit_no) AS inputs
        FROM ({activations_sql}) JOIN network_weights ON layer_no = {layer_no}
        GROUP BY row_ord
        """
    return f"""
    SELECT * FROM {table} LEFT JOIN (
        SELECT row_ord, {_NEURON_OUTPUT} AS output FROM ({activations_sql}) JOIN network_weights ON layer_no = 3
    ) USING (row_ord)
    """


STORED_NETWORK_ERRORS = f"""
{WITH_FEATURES},
misses AS (
    SELECT held_out, output - salary AS miss
    FROM ({with_network_output("training")}) JOIN splits USING (row_ord, salary)
)
SELECT dataset, count(miss) AS n, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM (VALUES ('train', false), ('validation', true)) datasets(dataset, held_out)
LEFT JOIN misses USING (held_out)
GROUP BY dataset
"""
