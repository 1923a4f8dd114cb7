"""The trip workload: bronze, silver and gold layers, checks, dashboard statistics and
analyses, each as DataFrame functions, plus jobs that run them from raw input files."""
