"""Build point-in-time training examples and model inputs from the three source tables.

Each customer has a *pivot date*. Their profile is built from purchases up to and including that date.
Purchases in the follow-up period become positive examples, and an equal number of articles that the
customer never purchased are sampled as negative examples.
"""
