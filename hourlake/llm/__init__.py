"""Operators that prepare text and embeddings for training language models.

Nothing else in the library imports this package. Its functions are pickled by value, so executors
need NumPy, PyArrow, xxhash and tokenizers installed, but not the package itself.
"""

from hourlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
