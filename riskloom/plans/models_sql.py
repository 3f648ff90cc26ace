"""The class-prior baseline in DuckDB SQL, the only model query that needs no fitting."""

PRIOR_BASELINE = """
SELECT sk_id_curr, (SELECT avg(target) FROM application_train) AS probability
FROM application_test"""
