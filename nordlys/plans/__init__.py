"""Dataset jobs, one module per feed.

Each job is available as a pure DataFrame transform (``*_from``) and as a
function of ``(spark, root)`` that reads the landed tables under ``root``.
"""
