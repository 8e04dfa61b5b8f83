"""Link analysis on Spark: ranks and graph metrics from wiki dumps, crawls and link tables."""

from linkloom.runtime.session import build_session
from linkloom.runtime.workspace import Workspace

__all__ = ["Workspace", "build_session"]
