"""Operators that prepare a text corpus for training language models. The payments lake does not depend on them."""
