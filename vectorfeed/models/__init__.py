"""Pluggable model clients and the Spark operators that call them on executors.

An embedder maps a list of texts to vectors; a chat client maps a request
body to (status, body, error).  The offline stand-ins make every job runnable
without a model server; the HTTP clients speak the OpenAI-compatible API.
"""

__all__ = []
