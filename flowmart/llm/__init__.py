"""Operators that prepare documents, pages, chats and vectors for language-model training."""
