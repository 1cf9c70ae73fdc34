"""Registry of outlier detectors, keyed by the name used in the settings and the model store.

Each detector is a module that provides:
    fit(training, settings): fit all groups at once and return a ``FitResult``.
    load(parts): load a stored model's artifacts as a function that maps vectors to its ``DECISION_FIELDS``.
    decide_in_parts(queries, parts): run the same scoring as a Spark job, if its models can be too large for one task.
"""

from doorpulse.operators.detectors import forest, lof, svm

DETECTORS = {detector.NAME: detector for detector in (forest, lof, svm)}
