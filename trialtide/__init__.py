"""Spark jobs that measure whether, where and how fast registered trials report their results."""

from trialtide.protocol import DEFAULT_PROTOCOL, Protocol

__all__ = ["DEFAULT_PROTOCOL", "Protocol"]
