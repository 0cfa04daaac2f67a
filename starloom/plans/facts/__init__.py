"""Load, reload, repair and reconcile balance facts by report date."""
