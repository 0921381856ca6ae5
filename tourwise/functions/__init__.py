"""Column expressions shared by the jobs: temporal repair, text repair and display labels."""
