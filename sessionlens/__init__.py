"""sessionlens: Spark jobs for behaviour-biometrics feeds and the model scores taken on them.

A profile (user) has sessions, a session has collections, and a collection holds behaviour
entries (swipes, keystrokes, clicks) and model predictions.  The package turns the raw JSON
Lines feeds into flat tables, exports them by profile, computes per-session metrics and runs
data-quality reports, all as DataFrame transformations that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"
