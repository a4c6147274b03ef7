"""Card sales analyses by customer, location, time and payment type."""
