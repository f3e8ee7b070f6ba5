"""Statistical models of payment, recovery, debtor behaviour and future registrations."""
