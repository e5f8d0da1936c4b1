"""knowhow: find future experts in question-and-answer communities with Spark.

The package turns six raw site tables (users, questions, answers, votes,
comments, tags) into a per-topic training set: each new user's first 120 days
of activity, described by 34 features, paired with the net votes they earn in
their first 600 days. Every step is a DataFrame operator that handles all
topics in one plan.
"""

from knowhow.config import Params, PageRankParams, TrueSkillParams

__all__ = ["Params", "PageRankParams", "TrueSkillParams"]
