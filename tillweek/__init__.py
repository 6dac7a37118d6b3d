"""Weekly retail sales reporting on a fiscal calendar, built on PySpark."""
