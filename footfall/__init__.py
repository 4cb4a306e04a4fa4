"""A lakehouse for e-commerce behaviour logs: from raw files to validated marts, streaming jobs and models."""

from footfall.session import build_session
from footfall.window import DEFAULT_WINDOW, BusinessWindow

__all__ = ["DEFAULT_WINDOW", "BusinessWindow", "build_session"]
