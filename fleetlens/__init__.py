"""fleetlens: Spark jobs that diagnose fleets of fibre (GPON) and DSL broadband devices.

The package is a set of DataFrame -> DataFrame operators and Column builders,
parameterised by a :class:`~fleetlens.spec.FamilySpec`, plus end-to-end jobs
(``fleetlens.plans``) and Structured Streaming variants (``fleetlens.streaming``).
"""

from fleetlens.spec import DSL, FAMILIES, FIBRE, FamilySpec

__all__ = ["DSL", "FAMILIES", "FIBRE", "FamilySpec"]
