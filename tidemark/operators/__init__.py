"""DataFrame-to-DataFrame transforms shared by the jobs in ``tidemark.plans``."""
