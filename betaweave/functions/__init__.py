"""Column expressions, constant tables and small vectorised numeric kernels."""
