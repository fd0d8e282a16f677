"""The jobs and reports.

Each takes a session and the folder of the input tables, and returns a DataFrame. Those that
write tables also take an ``output_dir``; without one they write to a new scratch folder.
"""
