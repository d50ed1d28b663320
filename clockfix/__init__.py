"""clockfix: Spark jobs that recover trustworthy acceptance instants for regulatory filings.

A filing's ``acceptanceDateTime`` text always looks like UTC, but some values are New York
wall-clock times. The jobs in this package reconcile duplicate rows, an earlier snapshot, the
previous corrected release and outside observations (live per-company JSON and filing headers)
to decide which reading is right for every filing, record the evidence behind each corrected
row, plan further evidence collection, audit the result on a frozen random sample and publish
verified, versioned releases.

Everything is expressed with the DataFrame API so that Catalyst plans it and the work scales
with the cluster; the driver only ever sees key names, manifests and one-row aggregates.
"""

from clockfix.plans.reconcile import Reconciliation

__all__ = ["Reconciliation"]
