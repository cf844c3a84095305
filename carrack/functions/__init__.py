"""Column-expression helpers: codes and months, CSV text, arrays, metrics."""
