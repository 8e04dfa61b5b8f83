"""DataFrame transformations.

The operators share a few schemas:

* lines: ``value``, one raw dump line per row
* graph: ``title``, ``links``; each entry of ``links`` is a *slot*
* state: a graph with a ``rank`` on every row
* ranking: ``title``, ``rank``

An operator that needs scratch space takes a ``Workspace``. Its result remains valid for as long as
that workspace is open.
"""
