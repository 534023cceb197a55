"""Models trained on the shop's historical data.

Feature aggregation and model fitting run on the cluster. A fitted model is a small set of parameters, stored as JSON
in the curated zone and applied as an ordinary column expression.
"""
