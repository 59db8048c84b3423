"""Jobs that train a model on historical contacts and loans, save it, and score with the saved model.

Each job takes a cutoff ``period``. Later data is excluded from training.
"""
