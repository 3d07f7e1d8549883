"""Data quality checks that detect input issues and measure their impact on the reports."""
