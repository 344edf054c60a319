"""Composed screening jobs.

:class:`~logscreen.plans.screening.Screening` wires the operators into the
detector's dataflow over one set of records; :mod:`logscreen.plans.queries`
exposes each result as a function of ``(spark, tables_dir)``;
:mod:`logscreen.plans.jobs` runs the jobs that write their outputs.
"""

from logscreen.plans.screening import Screening

__all__ = ["Screening"]
