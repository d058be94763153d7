"""Batch jobs. Each reads an input directory and writes its results to a workspace.

Each stored result records its lineage as a `basis`: the input files, settings and upstream result
versions it was built from. A rerun skips every step whose basis is unchanged.
"""
