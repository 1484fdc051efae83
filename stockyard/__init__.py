"""stockyard: a Spark warehouse for supply-chain feeds with a market-context side feed.

Raw CSV-style deliveries and saved video/comment API responses are landed into
rerun-safe raw tables (one slice per logical date), typed, reduced to the latest
version of every record, and published as a product star (dimensions and sales,
purchasing and stock facts) plus a separate video/comment pair. Declarative
quality checks gate each run and every step is written to an audit log.

Everything is expressed as DataFrame operations so Catalyst plans each step;
I/O stays at the edges (``sources``, ``storage``) and the jobs in ``plans``
compose the pure operators of ``operators`` and ``marts``.
"""

__version__ = "0.1.0"
