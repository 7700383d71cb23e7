"""clipframe: Spark-native analytics for machine-condition sound clips.

The package curates labelled clip catalogs, decodes WAV audio and extracts
spectral features, prepares and standardises training sets, trains and
scores a dense classifier, and reports on data balance, model quality,
training history and the scoring service. Every operator takes and returns
Spark DataFrames; clip rows never pass through the Spark driver.
"""

from clipframe.config import CLASSES, DEFAULT_ROOT

__all__ = ["CLASSES", "DEFAULT_ROOT"]
