"""DataFrame -> DataFrame operators of the intake, reconciliation and reporting jobs."""
