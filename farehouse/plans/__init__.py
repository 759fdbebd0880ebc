"""The batch jobs that write and maintain the warehouse's layers."""
