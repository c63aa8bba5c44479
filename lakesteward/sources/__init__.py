"""Reading and writing warehouse tables and lake objects."""
