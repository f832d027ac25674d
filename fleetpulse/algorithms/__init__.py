"""Generic, skew-resistant algorithms that stay balanced when one key holds a third of all rows."""
