"""Salary analytics and regression over job postings, on Spark."""

from wagecraft.layout import POSTINGS, Layout, Minimum
from wagecraft.session import build_session

__all__ = ["POSTINGS", "Layout", "Minimum", "build_session"]
